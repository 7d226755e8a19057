"""Small catalogs built from tuples for property tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from tagcatalog.model import (
    FILE_SCHEMA, FILE_TAG_SCHEMA, SAMPLE_FILE_SCHEMA, SAMPLE_SCHEMA, SAMPLE_TAG_SCHEMA, TAG_SCHEMA, Catalog,
)

T0 = dt.datetime(2018, 1, 1)


def tiny_catalog(spark, file_tags):
    """Files 1-5, no samples; ``file_tags`` are (file_id, tag_id, value). File type is bounded 1..1, reads at most 1."""
    tags = spark.createDataFrame(
        [(3576, "file_type", "text", None, True, None, None, 1, 1, None, None),
         (3577, "total_reads", "number", None, True, None, None, None, 1, None, None),
         (3592, "library_type", "text", None, True, None, None, None, None, None, None)], TAG_SCHEMA)
    files = spark.createDataFrame([(i, f"f{i}.bam", f"/seq/1/f{i}.bam", T0, T0, 1, 1) for i in range(1, 6)], FILE_SCHEMA)
    ft = spark.createDataFrame([(k, f, t, v, 1) for k, (f, t, v) in enumerate(file_tags)], FILE_TAG_SCHEMA)
    return Catalog(tags=tags, file=files, sample=spark.createDataFrame([], SAMPLE_SCHEMA), file_tag=ft,
                   sample_tag=spark.createDataFrame([], SAMPLE_TAG_SCHEMA),
                   sample_file=spark.createDataFrame([], SAMPLE_FILE_SCHEMA))
