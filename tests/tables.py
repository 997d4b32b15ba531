"""Small warehouse folders built by tests, with the declared schemas.

Rows are dicts; columns a test leaves out are NULL. Every value in these tables
is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import tempfile

from claimlens import schemas
from claimlens.sources.tables import ClaimTables

_ids = itertools.count(1)


def day(offset: int, base: dt.date = dt.date(2021, 3, 1)) -> dt.datetime:
    """Midnight ``offset`` days after ``base``."""
    return dt.datetime.combine(base + dt.timedelta(days=offset), dt.time())


def line(**values) -> dict:
    """A current professional encounter delivery line in 2021, overridable per field."""
    row = {
        "claim_trans_id": next(_ids),
        "tcn": f"T{next(_ids)}",
        "claim_line_num": 1,
        "mbr_id": "M1",
        "srv_dt": day(0),
        "latest_trans_ind": "Y",
        "claim_trans_src_cd": "E",
        "claim_class_cd": "60",
        "bill_npi": "A",
        "proc_cd_1": "59400",
    }
    row.update(values)
    return row


def build(spark, tables: dict[str, list[dict]]) -> ClaimTables:
    """Write each table to a fresh folder and return the folder's tables.

    Tables not given are written empty, so every study step can read them.
    """
    folder = tempfile.mkdtemp(prefix="claimlens-case-")
    for name, schema in schemas.TABLES.items():
        rows = tables.get(name, [])
        fields = schema.fieldNames()
        unknown = {k for row in rows for k in row} - set(fields)
        assert not unknown, f"{name}: unknown columns {unknown}"
        data = [tuple(row.get(f) for f in fields) for row in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return ClaimTables(spark, folder)
