"""Dropping boilerplate: the lines that many documents share. Only built-in functions are used."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.folders import materialize
from eventmill.llm.rows import ROW_COL, join_counted, pack_rows, unpack_rows
from eventmill.llm.texts import WHITE_SPACE, text_or_empty
from eventmill.operators.skew import HotKeys
from eventmill.sizes import ensure_parallelism


def drop_common_lines(
    docs: DataFrame,
    *,
    min_documents: int = 10,
    min_length: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The rows with the common lines taken out of their texts, ``n_lines`` and ``n_dropped``.

    A line's key is the line without ASCII white space at its ends and with A to Z in lower case.
    A key of ``min_length`` or more characters that occurs in ``min_documents`` or more rows loses
    all its lines everywhere. Repeats within a text count once; repeated rows each count. The other
    lines keep their order and spelling.

    Every row is returned, even if no text is left. A null text is one empty line and comes back
    empty. Ids may be null or repeated, and the copies of a very frequent row go to several tasks.

    Only 128-bit hashes and positions of lines are shuffled, and then each text once.
    """
    document = F.struct(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash")
    )
    keys = F.transform(
        _split_lines(text_col), lambda line: F.btrim(line, F.lit(WHITE_SPACE))
    )
    hashes = F.transform(
        keys,
        lambda key: F.when(F.length(key) >= min_length, F.md5(_lowercase_key(key))),
    )
    hashed = materialize(
        ensure_parallelism(docs.select(id_col, text_col)).select(
            document.alias("document"), hashes.alias("hashes")
        )
    )
    dropped = _find_common_line_positions(hashed, min_documents)
    rows = HotKeys.find(hashed, ["document"]).join(
        pack_rows(docs, document=document), dropped, "left"
    )
    rows = rows.withColumn("lines", _split_lines(f"{ROW_COL}.`{text_col}`"))
    positions = F.coalesce("positions", F.array().cast("array<int>"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), positions)
    return unpack_rows(
        rows,
        **{
            text_col: F.array_join(
                F.transform(kept, lambda no: F.get("lines", no)), "\n"
            )
        },
        n_lines=F.size("lines").cast("long"),
        n_dropped=F.size(positions).cast("long"),
    )


def _split_lines(text_col: str) -> Column:
    return F.split(text_or_empty(text_col), "\n")


def _lowercase_key(key: Column) -> Column:
    # ``lower`` is many times faster, but beyond ASCII it would change other letters too.
    is_ascii = F.octet_length(key) == F.length(key)
    translated = F.translate(key, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(key)).otherwise(translated)


def _find_common_line_positions(hashed: DataFrame, min_documents: int) -> DataFrame:
    """For each document that has common lines, their ``positions``."""
    common = materialize(
        hashed.selectExpr("explode(array_distinct(hashes)) AS hash")
        .filter("hash IS NOT NULL")
        .groupBy(F.unhex("hash").alias("hash"))
        .agg(F.count("*").alias("n_documents"))
        .filter(F.col("n_documents") >= min_documents)
    )
    lines = (
        hashed.selectExpr("document", "posexplode(hashes) AS (position, hash)")
        .filter("hash IS NOT NULL")
        .withColumn("hash", F.unhex("hash"))
    )
    matched = join_counted(
        lines,
        common,
        ["hash"],
        count="n_documents",
        total=common.agg(F.sum("n_documents")).first()[0] or 0,
        spread_by=F.xxhash64("document", "position"),
        how="left_semi",
    )
    return matched.groupBy("document").agg(F.collect_set("position").alias("positions"))
