"""Trade tables in Parquet, batch and streaming.

Older exports name the fields in upper case, with spaces, or with the time as a
timestamp.  :func:`normalize_trades` maps any of those layouts by name onto the
normalised columns, using the file's own schema, and fails on a missing
field instead of reading it as nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kandela.schema import TRADE_ALIASES, TRADE_FIELDS, TRADES_TABLE_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _canonical(name: str) -> str:
    return name.strip().lower().replace(" ", "_")


def _time_to_ms(c: Column, dtype: T.DataType) -> Column:
    # A timestamp becomes epoch milliseconds, dropping finer parts toward
    # earlier time; a whole number is already milliseconds.
    if isinstance(dtype, T.TimestampNTZType):
        # A wall-clock time without zone is read as UTC, by arithmetic only.
        micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").try_cast("timestamp_ntz"), c)
        return F.floor(micros / F.lit(1000)).cast("long")
    if isinstance(dtype, T.TimestampType):
        return F.unix_millis(c)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return c.cast("long")
    raise TypeError(f"trade time must be a timestamp or a whole number, found {dtype.simpleString()}")


def normalize_trades(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Map a trade layout onto the normalised seven columns by name.

    ``keep`` names further columns (such as ``symbol``) to carry unchanged.
    Raises ``ValueError`` when one of the seven fields is missing.
    """
    found: dict[str, T.StructField] = {}
    for field in df.schema.fields:
        target = TRADE_ALIASES.get(_canonical(field.name))
        if target is not None and target not in found:
            found[target] = field
    missing = [name for name, _ in TRADE_FIELDS if name not in found]
    if missing:
        raise ValueError(f"trade layout lacks column(s) {missing}; found {df.columns}")
    cols = []
    for name, dtype in TRADE_FIELDS:
        src = found[name]
        c = F.col(f"`{src.name}`")
        if name == "time_ms":
            c = _time_to_ms(c, src.dataType)
        else:
            c = c.cast(dtype)
        cols.append(c.alias(name))
    return df.select(*cols, *[F.col(k) for k in keep])


def read_trade_parquet(spark: SparkSession, path: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Read trade Parquet by the file's own schema and normalise it."""
    return normalize_trades(spark.read.parquet(path), keep=keep)


def read_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The normalised trades table (seven fields, ``symbol`` and ``batch_no``)."""
    df = read_table(spark, tables_dir, "trades")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in TRADES_TABLE_SCHEMA.fields])


def stream_trade_files(spark: SparkSession, path: str, schema: T.StructType = TRADES_TABLE_SCHEMA,
                       files_per_batch: int | None = None, glob: str | None = None) -> DataFrame:
    """Trade files arriving in a folder, as a stream with a fixed schema.

    ``files_per_batch`` bounds the size of a micro-batch; it changes no result.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)
