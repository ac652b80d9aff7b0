import re
from pathlib import Path

import pyarrow.parquet as pq


def get_write_plan(writes, path_suffix):
    """Return the physical plan of the last write to a path with the given suffix."""
    return [plan for path, plan in writes.items() if path.endswith(path_suffix)][-1]


def get_hash_shuffles(plan):
    """Return the partition keys and partition count of each hash shuffle in a plan."""
    matches = re.findall(r"Exchange hashpartitioning\((.*), (\d+)\), [A-Z]", plan)
    return [
        (tuple(dict.fromkeys(re.findall(r"(\w+)#", keys))), int(num_partitions))
        for keys, num_partitions in matches
    ]


def get_compression_codecs(folder):
    """Return the compression codecs used by the non-empty Parquet files under a folder."""
    footers = [pq.read_metadata(file) for file in Path(folder).rglob("part-*.parquet")]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }
