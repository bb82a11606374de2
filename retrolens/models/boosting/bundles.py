"""Feature bundling: encode several slots as one code, so gradients are accumulated per bundle instead of per slot.

Each code identifies a combination of bins observed in the data. The per-code histogram is then aggregated
into a per-cell histogram, where a cell is one (slot, bin) pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from retrolens.models.boosting.bins import LOWEST_BIN
from retrolens.operators.blocks import take_unchecked


class Codebook(NamedTuple):
    """Lookup tables for the ``size`` codes of one partition. Bundles occupy consecutive code ranges.

    For each slot, ``bundles`` holds its bundle index and ``bins`` its bin for each code, starting at ``first_codes``.
    ``members`` lists the codes that belong to each of the ``cells``, with the group offsets in ``starts``.
    """

    size: int
    bundles: np.ndarray
    first_codes: Sequence[int]
    bins: Sequence[np.ndarray]
    members: np.ndarray
    cells: np.ndarray
    starts: np.ndarray

    def column(self, codes: np.ndarray, slot: int) -> np.ndarray:
        """Decode the bins of one slot from ``[bundle, row]`` codes."""
        return take_unchecked(
            self.bins[slot], codes[self.bundles[slot]] - self.first_codes[slot]
        )

    def by_cell(self, code_histogram: np.ndarray, num_cells: int) -> np.ndarray:
        """Aggregate a ``[node, code]`` histogram into a ``[node, cell]`` histogram."""
        histogram = np.zeros((len(code_histogram), num_cells), code_histogram.dtype)
        histogram[:, self.cells] = np.add.reduceat(
            code_histogram.take(self.members, axis=1, mode="wrap"), self.starts, axis=1
        )
        return histogram


def bundle_features(
    binned: np.ndarray, cell_offsets: np.ndarray, most_codes: int
) -> tuple[Codebook, np.ndarray]:
    """Encode ``[row, slot]`` bins as ``[bundle, row]`` codes. Only single-slot bundles may exceed ``most_codes``.

    The first slot provides each node's total. The lowest bin of every other slot can be derived from that total,
    so it is not accumulated.
    """
    num_codes = 0
    codes = []
    slot_info = {}
    members = []
    cells = []
    for slots, representative_rows, local_codes in _iter_bundles(
        binned, cell_offsets, most_codes
    ):
        for slot in slots:
            bins = binned[representative_rows, slot]
            included_codes = np.flatnonzero((bins != LOWEST_BIN) | (slot == 0))
            slot_info[slot] = len(codes), num_codes, bins
            members.append(num_codes + included_codes)
            cells.append(cell_offsets[slot] + bins[included_codes])
        codes.append(
            (num_codes + local_codes).astype(
                np.min_scalar_type(num_codes + len(representative_rows))
            )
        )
        num_codes += len(representative_rows)
    bundles, code_offsets, bins = zip(*(slot_info[slot] for slot in sorted(slot_info)))
    order = np.argsort(np.concatenate(cells), kind="stable")
    sorted_members = np.concatenate(members)[order].astype(
        np.min_scalar_type(num_codes)
    )
    nonempty_cells, starts = np.unique(np.concatenate(cells)[order], return_index=True)
    return Codebook(
        num_codes,
        np.array(bundles),
        code_offsets,
        bins,
        sorted_members,
        nonempty_cells,
        starts,
    ), np.stack(codes)


def _iter_bundles(
    binned: np.ndarray, cell_offsets: np.ndarray, most_codes: int
) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Yield each bundle's slots, a representative row index per code, and the code of every row.

    Slots with the fewest bins are bundled first.
    """

    def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Downcast the keys, since narrow integers are sorted in linear time.
        return np.unique(
            keys.astype(np.min_scalar_type(keys.max())),
            return_index=True,
            return_inverse=True,
        )[1:]

    first_slot, *remaining_slots = np.argsort(
        np.diff(cell_offsets), kind="stable"
    ).tolist()
    slots, (representative_rows, codes) = [first_slot], factorize(binned[:, first_slot])
    for slot in remaining_slots:
        candidate = factorize(
            binned[:, slot].astype(np.intp) * len(representative_rows) + codes
        )
        if len(candidate[0]) > most_codes:
            yield slots, representative_rows, codes
            slots, candidate = [], factorize(binned[:, slot])
        slots, (representative_rows, codes) = [*slots, slot], candidate
    yield slots, representative_rows, codes
