"""Schema evolution: records written under several schema versions read
through one reader schema.

Each writer version has a declared projection onto the reader schema.  A
reader field the writer lacks takes its default; a field the writer has but
left null is an error, never defaulted.  All versions are decoded in one
scan: the version picks the projection row by row.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions.payloads import whole_json

CORRUPT = "_corrupt"


@dataclass(frozen=True)
class WriterSchema:
    """A writer version: its JSON fields (DDL) and how they map to the reader.

    ``required`` fields must be present and non-null; ``mapping`` gives, per
    reader field, the writer field it comes from; ``defaults`` gives reader
    fields the writer lacks.
    """
    ddl: str
    required: tuple[str, ...]
    mapping: Mapping[str, str]
    defaults: Mapping[str, object] = field(default_factory=dict)


def decode_versions(df: DataFrame, *, version: Column, text: Column,
                    writers: Mapping[object, WriterSchema], reader: Mapping[str, str]) -> DataFrame:
    """Adds ``_reason`` (null when the record is readable) and one column per
    reader field (``reader`` maps field name to Spark type)."""
    out = df.withColumn("_version", version).withColumn("_text", text)
    reason = F.when(F.col("_version").isNull(), F.lit("unknown schema version"))
    values: dict[str, Column] = {}
    for v, writer in writers.items():
        parsed = F.from_json(whole_json("_text"), f"{writer.ddl}, {CORRUPT} string",
                             {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
        col = f"_v{v}"
        out = out.withColumn(col, F.when(F.col("_version") == F.lit(v), parsed))
        this = F.col("_version") == F.lit(v)
        bad_json = F.col("_text").isNull() | F.col(col).isNull() | F.col(col)[CORRUPT].isNotNull()
        reason = reason.when(this & bad_json, F.lit("value is not JSON"))
        for name in writer.required:
            reason = reason.when(this & F.col(col)[name].isNull(), F.lit(f"field {name} missing or null"))
        for target, dtype in reader.items():
            if target in writer.mapping:
                expr = F.col(col)[writer.mapping[target]].cast(dtype)
            else:
                expr = F.lit(writer.defaults[target]).cast(dtype)
            chosen = F.when(this, expr)
            values[target] = chosen if target not in values else chosen.otherwise(values[target])
    out = out.withColumn("_reason", reason)
    for target, expr in values.items():
        out = out.withColumn(target, F.when(F.col("_reason").isNull(), expr))
    return out.drop("_version", "_text", *[f"_v{v}" for v in writers])
