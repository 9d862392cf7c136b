"""CSV cells and archive names.

Two quoting rules exist.  The original cell rule quotes a value holding a
double quote, a comma or LF, and leaves a lone CR bare.  The export rule also
quotes CR, so every written record reads back unchanged.  In both, null and
empty give an empty cell, inner quotes are doubled and nothing is trimmed.  An
archive that tells null from empty text puts quotes around the empty one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.cutoffs import epoch_millis, utc_month


def _col(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def csv_cell(value, quote_cr: bool = True, quote_empty: bool = False) -> Column:
    v = _col(value)
    needs = v.contains('"') | v.contains(",") | v.contains("\n")
    if quote_cr:
        needs = needs | v.contains("\r")
    if quote_empty:
        needs = needs | (v == "")
    quoted = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(v.isNull(), F.lit("")).when(needs, quoted).otherwise(v)


def csv_record(values, quote_cr: bool = True) -> Column:
    """Join an array of cell values into one CSV record (no line ending)."""
    return F.array_join(F.transform(_col(values), lambda v: csv_cell(v, quote_cr)), ",")


def csv_record_of(values: list[Column], quote_cr: bool = True, quote_empty: bool = False) -> Column:
    """Join a known list of cell values into one CSV record.

    Unlike ``csv_record`` this needs no higher-order function, so the whole
    expression is compiled with the rest of the stage.
    """
    return F.concat_ws(",", *[csv_cell(v, quote_cr, quote_empty) for v in values])


def archive_name(table, cutoff, as_of, run_id) -> Column:
    """``<table>_archive_until_<yyyy-MM of cutoff in UTC>_<epoch ms>_<run>.csv``."""
    return F.concat(_col(table), F.lit("_archive_until_"), utc_month(_col(cutoff)),
                    F.lit("_"), epoch_millis(_col(as_of)).cast("string"),
                    F.lit("_"), _col(run_id), F.lit(".csv"))
