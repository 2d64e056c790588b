"""Raw record scans.

Raw tables are read with their declared schema. Parquet scans keep each row's file and
position (``_metadata``), which the surrogate-key step uses to number rows without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelwise import schemas

SOURCE_FILE_COL = "_src_file"
SOURCE_ROW_COL = "_src_row"

RAW_SCHEMAS = {
    "permit_records": schemas.RAW_PERMITS,
    "permit_status_records": schemas.RAW_STATUS_MESSAGES,
    "assessment_records": schemas.RAW_ASSESSMENTS,
    "neighbourhood_profiles": schemas.RAW_PROFILES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, path: str, schema: StructType, with_position: bool = False) -> DataFrame:
    """Scan a Parquet raw table with a declared schema.

    With ``with_position`` two extra columns carry the file path and the row's index in
    that file, so rows can be numbered from the scan alone.
    """
    df = spark.read.schema(schema).parquet(path)
    if with_position:
        df = df.select(
            *df.columns,
            F.col("_metadata.file_path").alias(SOURCE_FILE_COL),
            F.col("_metadata.row_index").alias(SOURCE_ROW_COL),
        )
    return df


def read_raw_table(spark: SparkSession, data_dir: str, name: str, with_position: bool = False) -> DataFrame:
    """Read raw table ``name`` from a folder of them."""
    return read_raw(spark, table_path(data_dir, name), RAW_SCHEMAS[name], with_position)


def scan_csv(
    spark: SparkSession,
    folder: str,
    glob: str = "*.csv",
    schema: StructType | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read every CSV file in ``folder`` that matches ``glob``, as text, with a header.

    Quotes are escaped by doubling. ``multi_line`` keeps line breaks inside quotes, and then
    each file is read by one task; without it large files are split. Short rows are
    padded with nulls. Tokens that mean "missing" in common CSV exports are nulled.
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .option("pathGlobFilter", glob)
        .option("enforceSchema", False)
    )
    df = reader.schema(schema).csv(folder) if schema is not None else reader.csv(folder)
    return null_missing_tokens(df)


# A line of whole CSV fields: each without quotes, or quoted to its end. Blank lines and byte order marks are left to the slower reader.
_CSV_FIELD = r'(?:"[^"\r]*+(?:""[^"\r]*+)*+"|[^",\r]*+)'
WHOLE_CSV_LINE = rf"\A(?!\s+\z|\x{{FEFF}}){_CSV_FIELD}(?:,{_CSV_FIELD})*+\r?\z"


def has_breaks_in_fields(spark: SparkSession, folder: str, glob: str = "*.csv") -> bool:
    """Whether a line of the CSV files in ``folder`` may end inside a field; large files are looked through by several tasks."""
    lines = spark.read.option("pathGlobFilter", glob).option("lineSep", "\n").text(folder).select("value")
    return not lines.filter(~F.col("value").rlike(WHOLE_CSV_LINE)).isEmpty()


# Text that CSV exports commonly use for a missing value; read as null by scan_csv.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def null_missing_tokens(df: DataFrame) -> DataFrame:
    exprs = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.dataType.typeName() == "string":
            c = F.when(~c.isin(MISSING_TOKENS), c)
        exprs.append(c.alias(field.name))
    return df.select(*exprs)
