"""JDBC option building (no database is started in tests)."""

import pytest

from waterline.sources import jdbc


def test_parallel_read_options():
    opts = jdbc.read_options("jdbc:postgresql://db.example.invalid/x", "billing_reads",
                             partition_column="installation", lower_bound=0, upper_bound=100,
                             num_partitions=4)
    assert opts["partitionColumn"] == "installation" and opts["numPartitions"] == "4"
    assert opts["fetchsize"] == "10000"


def test_partition_column_needs_bounds():
    with pytest.raises(ValueError):
        jdbc.read_options("jdbc:x", "t", partition_column="c")


def test_batched_write_options():
    opts = jdbc.write_options("jdbc:x", "next_read", batch_size=1000)
    assert opts["batchsize"] == "1000" and opts["truncate"] == "true"
