"""Category vocabularies: label-to-code tables, encoding and decoding.

A vocabulary is a table ``(column_name, label, code)``.  Codes number each
column's distinct non-null labels 0..k-1 in code-point order (Spark compares
strings byte-wise in UTF-8, which is code-point order), case-sensitive.
Vocabularies are bounded by the number of distinct aircraft types, engines
and airports, not by the number of flights, and are broadcast after a size
check.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from trailcast.operators.features import CATEGORY_COLUMNS, FEATURE_KEY, FEATURES
from trailcast.operators.joins import bounded_broadcast


def fit_vocabulary(features: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Label-to-code table of the category columns, fitted on ``features``."""
    labels = features.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("label")) for c in columns]))).where("label is not null")
    distinct = labels.distinct()
    code = F.row_number().over(Window.partitionBy("column_name").orderBy("label")) - 1
    return distinct.withColumn("code", code.cast("int"))


def _column_vocab(vocab: DataFrame, column: str) -> DataFrame:
    return vocab.where(F.col("column_name") == column).select("label", "code")


def flag_known_labels(features: DataFrame, vocab: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Add ``known_<column>`` for each category column: whether the vocabulary has its label."""
    out = features
    for c in columns:
        labels = bounded_broadcast(_column_vocab(vocab, c).select(F.col("label").alias(f"_k_{c}")))
        out = out.join(labels, F.col(c) == F.col(f"_k_{c}"), "left").withColumn(f"known_{c}", F.col(f"_k_{c}").isNotNull()).drop(f"_k_{c}")
    return out


def all_known(columns: list[str] = CATEGORY_COLUMNS) -> Column:
    return reduce(and_, [F.col(f"known_{c}") for c in columns])


def _dropped(columns: list[str]) -> list[Column]:
    """Rows with an unknown label in each column, and in any."""
    flags = {c: ~F.col(f"known_{c}") for c in columns} | {"any_column": ~all_known(columns)}
    return [F.coalesce(F.sum(f.cast("long")), F.lit(0).cast("long")).alias(c) for c, f in flags.items()]


def known_category_features(features: DataFrame, vocab: DataFrame, columns: list[str] = CATEGORY_COLUMNS,
                            dropped: Observation | None = None) -> DataFrame:
    """Rows whose category labels all occur in the vocabulary.

    The others are counted as they pass by, for each column and for
    ``any_column``: ``dropped`` has the numbers after the first action, and
    listeners get them under a name that begins with ``unknown_categories``.
    """
    flagged = flag_known_labels(features, vocab, columns).observe(dropped or f"unknown_categories_{uuid.uuid4().hex}", *_dropped(columns))
    return flagged.where(all_known(columns)).select(*features.columns)


def unknown_category_counts(features: DataFrame, vocab: DataFrame,
                            columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Per category column, how many rows carry a label outside the vocabulary.

    A row with several unknown labels counts once in each of those columns;
    ``any_column`` counts each dropped row once.
    """
    wide = flag_known_labels(features, vocab, columns).agg(*_dropped(columns))
    return wide.select(F.inline(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).alias("n_dropped")) for n in wide.columns])))


def encode_categories(features: DataFrame, vocab: DataFrame, strict: bool = False,
                      columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Replace category labels by their integer codes, keeping column names.

    In skip mode a row with an unseen label is dropped; in strict mode the
    presence of any unseen label raises ``ValueError`` before anything is
    returned.
    """
    if strict:
        unknown = unknown_category_counts(features, vocab, columns).where(
            (F.col("column_name") != "any_column") & (F.col("n_dropped") > 0)).collect()
        if unknown:
            detail = ", ".join(f"{r['column_name']} ({r['n_dropped']} rows)" for r in unknown)
            raise ValueError(f"labels outside the vocabulary in: {detail}")
    order = features.columns
    out = features
    for c in columns:
        codes = bounded_broadcast(_column_vocab(vocab, c).select(
            F.col("label").alias(f"_l_{c}"), F.col("code").alias(f"_c_{c}")))
        out = (out.join(codes, F.col(c) == F.col(f"_l_{c}"), "inner")
               .drop(c, f"_l_{c}").withColumnRenamed(f"_c_{c}", c))
    return out.select(*order)


def decode_categories(encoded: DataFrame, vocab: DataFrame,
                      columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Replace codes by their labels; absent columns are left alone."""
    order = encoded.columns
    out = encoded
    for c in columns:
        if c not in order:
            continue
        labels = bounded_broadcast(_column_vocab(vocab, c).select(
            F.col("code").alias(f"_c_{c}"), F.col("label").alias(f"_l_{c}")))
        out = (out.join(labels, F.col(c) == F.col(f"_c_{c}"), "left")
               .drop(c, f"_c_{c}").withColumnRenamed(f"_l_{c}", c))
    return out.select(*order)


def vocabulary_labels(vocab: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> list[list[str]]:
    """Each column's labels in code order, for building a model's indexer.

    This is the model's own parameter set: its size is the number of
    distinct categories, not the number of rows.
    """
    rows = (vocab.groupBy("column_name")
            .agg(F.array_sort(F.collect_list(F.struct("code", "label"))).alias("pairs"))
            .collect())
    by_col = {r["column_name"]: [p["label"] for p in r["pairs"]] for r in rows}
    return [by_col.get(c, []) for c in columns]


# ---- reference SQL -------------------------------------------------------

def fit_vocabulary_sql(features_sql: str) -> str:
    unions = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS label FROM f WHERE {c} IS NOT NULL"
        for c in CATEGORY_COLUMNS)
    return f"""
WITH f AS ({features_sql}),
l AS (SELECT DISTINCT column_name, label FROM ({unions}))
SELECT column_name, label,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY label COLLATE "C") - 1 AS INTEGER) AS code
FROM l
"""


def known_sql(features_sql: str, vocab_sql: str) -> str:
    conds = " AND ".join(
        f"{c} IN (SELECT label FROM v WHERE column_name = '{c}')" for c in CATEGORY_COLUMNS)
    return f"WITH v AS ({vocab_sql}) SELECT * FROM ({features_sql}) WHERE {conds}"


def encode_sql(known_features_sql: str, vocab_sql: str) -> str:
    joins = " ".join(
        f"JOIN (SELECT label, code FROM v WHERE column_name = '{c}') v_{c} ON k.{c} = v_{c}.label"
        for c in CATEGORY_COLUMNS)
    cols = ", ".join(f"v_{c}.code AS {c}" if c in CATEGORY_COLUMNS else f"k.{c}" for c in FEATURE_KEY)
    return f"WITH v AS ({vocab_sql}) SELECT {cols} FROM ({known_features_sql}) k {joins}"


__all__ = ["fit_vocabulary", "known_category_features", "unknown_category_counts", "encode_categories",
           "decode_categories", "vocabulary_labels", "fit_vocabulary_sql", "known_sql", "encode_sql",
           "FEATURES"]
