"""Second-order gradient boosting for log loss (Chen and Guestrin, KDD 2016), training many models at once.

MLlib's booster has no L2 penalty, minimum child weight or missing value handling, and it runs one
Spark job per tree level for every fold and parameter setting: about 70,000 for a modest grid. Here
all models share one aggregation. Tasks build gradient histograms by model, node and feature bin,
Spark shuffles the histograms by model, and the reducers choose the splits.
"""
