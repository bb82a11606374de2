"""Linear causal graphs: prior knowledge, fitting, bootstrap stability and effect reports."""
