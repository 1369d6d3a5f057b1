"""Exact duplicates found by comparing content-defined chunk recipes.

Every text is cut into chunks where its own content says so, and each chunk
becomes an identifier. The chunk dictionary checks that an identifier stands for
one content only. Two texts are equal exactly when their ordered identifier lists
(recipes) are, so after the first scan only 8 bytes per chunk move between
executors, however long the documents are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipsight.llm.common import join_groups, keep_documents, stored

#: Runs of blanks other than a single space; replacing these by one space normalises a text.
_UNEVEN_BLANKS = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
#: A chunk ends after the first sentence end past 256 characters, or after 4,096 characters without one.
_CHUNK = r"(?s).{256,4095}?[.!?] |.{1,4096}"


def normalised_text(text: Column) -> Column:
    """The text with each run of ASCII blanks as one space; empty for NULL."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _UNEVEN_BLANKS, " ")


def chunk_recipes(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, text_sha256, the chunks' identifiers in order, and a second hash of each chunk."""
    text = docs.select("doc_id", normalised_text(F.col("text")).alias("text"))
    chunks = text.select(
        "doc_id",
        F.sha2("text", 256).alias("text_sha256"),
        F.regexp_extract_all("text", F.lit(_CHUNK), F.lit(0)).alias("chunks"),
    )
    return chunks.select(
        "doc_id",
        "text_sha256",
        F.transform("chunks", lambda c: F.xxhash64(c)).alias("recipe"),
        F.transform("chunks", lambda c: F.xxhash64(F.lit("check"), c)).alias("checks"),
    )


def unverified_identifiers(recipes: DataFrame) -> DataFrame:
    """One row with the chunk identifiers that stand for more than one content.

    The dictionary holds one row per distinct chunk. Among n distinct chunks
    about n * n / 2**65 identifiers clash: none in practice, about a thousand in
    100 TB of text, so the list fits in one row.
    """
    chunk = recipes.select(F.explode(F.arrays_zip("recipe", "checks")).alias("c"))
    dictionary = chunk.groupBy(F.col("c.recipe").alias("id")).agg(
        F.min("c.checks").alias("low"), F.max("c.checks").alias("high")
    )
    return dictionary.where("low <> high").agg(F.collect_list("id").alias("ids"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group equal texts and mark the document that stays.

    Returns one row per input row: doc_id, keep_id (smallest doc_id with that
    text), group_size, kept, text_sha256. NULL text counts as empty, and empty
    texts equal each other. Rows that share a doc_id and a text are one document
    and stay together; a NULL doc_id stays only where no other id has its text.
    An empty table gives an empty result; other columns are ignored.
    """
    recipes = stored(chunk_recipes(docs), "chunk_recipes")
    clashing = unverified_identifiers(recipes).scalar()
    # A recipe with a clashing identifier is told apart by its second hashes as well.
    exact = F.when(F.arrays_overlap("recipe", clashing), F.concat("recipe", "checks")).otherwise(F.col("recipe"))
    keyed = recipes.select("doc_id", "text_sha256", exact.alias("recipe"))
    repeated = (
        keyed.groupBy("recipe")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    return join_groups(keyed, repeated, "recipe", "doc_id").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the later copies of equal texts; all columns stay."""
    return keep_documents(docs, exact_duplicates(docs).where("kept").select("doc_id").distinct())
