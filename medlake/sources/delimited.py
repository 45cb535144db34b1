"""Delimited and fixed-width source files.

Every reader binds columns by position to a declared schema (nothing is
inferred) and, where the source promises well-formed rows, fails the load on a
malformed one (``FAILFAST``).  Files are split across tasks by Spark; only
quoted dialects whose fields may span lines must be read whole per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bytes 128 to 159 as Latin-1 reads them, and the characters that Windows-1252 has there.
# Spark reads Latin-1 but not Windows-1252, which has all other bytes alike.
LATIN_CONTROLS = "".join(map(chr, [128, *range(130, 141), 142, *range(145, 157), 158, 159]))
WINDOWS_CHARACTERS = LATIN_CONTROLS.encode("latin-1").decode("cp1252")

# CSV writing options: header row, quotes doubled inside quoted fields, and
# leading and trailing blanks kept as written.
CSV_WRITE = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def string_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def read_delimited(
    spark: SparkSession,
    paths,
    schema: T.StructType,
    sep: str = ",",
    encoding: str = "UTF-8",
    header: bool = True,
    quoted: bool = True,
    multiline: bool = False,
    date_format: str = "yyyy-MM-dd",
) -> DataFrame:
    """Typed positional load of comma, tab, pipe or tilde files; a bad row fails the load."""
    windows = encoding.lower().replace("-", "") in ("windows1252", "cp1252")
    reader = (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", header)
        .option("encoding", "ISO-8859-1" if windows else encoding)
        .option("mode", "FAILFAST")
        .option("dateFormat", date_format)
        .option("multiLine", multiline)
        .option("enforceSchema", True)
    )
    reader = reader.option("quote", '"').option("escape", '"') if quoted else reader.option("quote", "")
    rows = reader.csv(paths)
    return _from_windows(rows) if windows else rows


def _from_windows(rows: DataFrame) -> DataFrame:
    """Text that was read as Latin-1 as Windows-1252 means it."""
    return rows.select(*[
        F.translate(f.name, LATIN_CONTROLS, WINDOWS_CHARACTERS).alias(f.name) if f.dataType == T.StringType() else F.col(f.name)
        for f in rows.schema
    ])


# Columns of the terminology release files, in file order.
RRF_COLUMNS = {
    "rxn_atoms": [
        "rxcui", "lat", "ts", "lui", "stt", "sui", "ispref", "rxaui", "saui", "scui", "sdui", "sab", "tty",
        "code", "str", "srl", "suppress", "cvf",
    ],
    "rxn_rels": [
        "rxcui1", "rxaui1", "stype1", "rel", "rxcui2", "rxaui2", "stype2", "rela", "rui", "srui", "sab", "sl",
        "dir", "rg", "suppress", "cvf",
    ],
    "rxn_attrs": [
        "rxcui", "lui", "sui", "rxaui", "stype", "code", "atui", "satui", "atn", "sab", "atv", "suppress", "cvf",
    ],
}

# Fields a release row must carry.
RRF_REQUIRED = {
    "rxn_atoms": ["rxcui", "lat", "rxaui", "sab", "tty", "code", "str"],
    "rxn_rels": ["sab"],
    "rxn_attrs": ["atn", "sab"],
}


def read_rrf(spark: SparkSession, paths, table: str) -> DataFrame:
    """A pipe-separated terminology file: no header, no quoting, and an empty
    last column made by the trailing pipe, which is dropped."""
    columns = RRF_COLUMNS[table]
    schema = string_schema(columns + ["_trailing"])
    df = read_delimited(spark, paths, schema, sep="|", header=False, quoted=False)
    return df.drop("_trailing")


def split_required(df: DataFrame, required: list[str]) -> tuple[DataFrame, DataFrame]:
    """(rows carrying every required field, rows missing one)."""
    ok = F.lit(True)
    for name in required:
        ok = ok & F.col(name).isNotNull()
    return df.where(ok), df.where(~ok)


def read_multipart(spark: SparkSession, pattern: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Append the part files matching a glob, each with its own header row, in one scan."""
    return read_delimited(spark, pattern, schema, sep=sep, header=True)


def read_fixed_width(spark: SparkSession, paths, colspecs: list[tuple[str, int, int | None]]) -> DataFrame:
    """Cut lines into string columns at 0-based, half-open offsets (end None: to the end of the line)."""
    lines = spark.read.text(paths)
    cols = []
    for name, start, end in colspecs:
        if end is None:
            piece = F.expr(f"substring(value, {start + 1})")
        else:
            piece = F.substring("value", start + 1, end - start)
        cols.append(F.nullif(F.trim(piece), F.lit("")).alias(name))
    return lines.select(*cols)


def transcode_tsv(spark: SparkSession, source, target: str, encoding: str = "windows-1252") -> DataFrame:
    """Convert tab-separated files in a legacy encoding to UTF-8 CSV; returns the written rows."""
    windows = encoding.lower().replace("-", "") in ("windows1252", "cp1252")
    df = (
        spark.read.option("sep", "\t")
        .option("header", True)
        .option("encoding", "ISO-8859-1" if windows else encoding)
        .option("quote", "")
        .option("mode", "FAILFAST")
        .csv(source)
    )
    df = _from_windows(df) if windows else df
    df.write.mode("overwrite").options(**CSV_WRITE).option("encoding", "UTF-8").csv(target)
    return spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(target)
