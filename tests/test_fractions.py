"""Shares of row counts and limits of tree depth."""

import pytest

from churnlens.operators import inject, modeling


def test_floor_share_follows_the_written_fraction():
    assert [inject.floor_share(0.35, m) for m in (180, 179, 0)] == [63, 62, 0]


def test_deeper_trees_than_possible_are_refused():
    with pytest.raises(ValueError):
        modeling._tree_depth({"max_depth": 31})
