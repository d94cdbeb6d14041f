"""Packing of rests that fill no sequence exactly."""

import numpy as np

from ticketlens.llm.packing import _Packer


def test_sequences_take_whole_rests_as_far_as_they_reach():
    packer = _Packer(16, 0)
    for i, length in enumerate([10, 10, 5, 5]):
        packer.add(i, np.full(length, i, dtype="<u4"))
    packer.pack()
    packer.flush()
    whole = [total for _, start, length, total, sequence, _, _ in packer.ready if sequence == 0 and length == total]
    assert sorted(whole) == [5, 10]
    assert sum(piece[2] for piece in packer.ready) == 30
