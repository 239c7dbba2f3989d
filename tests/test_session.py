"""Settings that keep the work of one task small, whatever the size of the tables."""

from __future__ import annotations

import pytest

from quaylake import session


@pytest.fixture()
def first_partitions(spark):
    before = spark.conf.get(session.FIRST_PARTITIONS_KEY)
    yield int(before)
    spark.conf.set(session.FIRST_PARTITIONS_KEY, before)


def test_shuffles_of_large_tables_start_with_more_partitions(spark, first_partitions):
    session.allow_for_table(spark, 1 << 20)
    assert int(spark.conf.get(session.FIRST_PARTITIONS_KEY)) == first_partitions
    session.allow_for_table(spark, 10 * first_partitions * session.TABLE_BYTES_PER_PARTITION)
    assert int(spark.conf.get(session.FIRST_PARTITIONS_KEY)) == 10 * first_partitions


def test_small_partitions_are_joined_up_to_a_quarter_of_the_usual_size(spark):
    assert spark.conf.get(session.JOINED_BYTES_KEY) == session.JOINED_BYTES
