"""Session helpers."""

from quarry.session import partitions_for, stable_tag


def test_partitions_for_rounds_up_and_never_reaches_zero():
    assert partitions_for(0) == 1
    assert partitions_for(1) == 1
    assert partitions_for(128 << 20) == 1
    assert partitions_for((128 << 20) + 1) == 2
    assert partitions_for(100 << 40) == 819200


def test_stable_tag_depends_only_on_its_parts():
    assert stable_tag("a", "b") == stable_tag("a", "b")
    assert stable_tag("a", "b") != stable_tag("ab")
