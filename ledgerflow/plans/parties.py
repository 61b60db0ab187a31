"""One id for each party: spellings that differ in case, accents or outer blanks are brought together before gold."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerflow.plans.refresh import gold_mart, silver_clean
from ledgerflow.schemas import COUNTERPARTY, LEDGER_COLUMNS, USER

PARTIES_LAYER = "parties"
PARTIES = "id string, party_id string, n_uses bigint"

# The characters with Unicode's White_Space property.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def plain_spelling(text: str) -> str:
    """``text`` decomposed, without nonspacing marks, each character in lower case, without outer white space."""
    letters = (c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")
    return "".join(c.lower() for c in letters).strip(WHITE_SPACE)


@F.pandas_udf(StringType())
def _plain_spellings(ids: pd.Series) -> pd.Series:
    return ids.map(plain_spelling)


def party_ids(bronze: DataFrame) -> DataFrame:
    """Every distinct user or counterparty id with its party's id and how often it occurs.

    A party goes by its most used spelling; ties go to the smallest in binary order.  NULL is no id.
    Ids are counted first, so each is respelled once however many transfers bear it.
    """
    uses = bronze.select(F.explode(F.array(USER, COUNTERPARTY)).alias("id")).where("id IS NOT NULL")
    uses = uses.groupBy("id").agg(F.count(F.lit(1)).alias("n_uses"))
    # ASCII ids, nearly all of them, are respelled without leaving the JVM.
    ascii_id = F.col("id").rlike(r"\A[\x21-\x7E]*\z")
    plain = uses.where(ascii_id).withColumn("spelling", F.lower("id"))
    other = uses.where(~ascii_id).withColumn("spelling", _plain_spellings("id"))
    spelled = plain.union(other)
    chosen = spelled.groupBy("spelling").agg(F.min(F.struct((-F.col("n_uses")).alias("rank"), F.col("id").alias("party_id"))).alias("first"))
    return spelled.join(chosen, "spelling").select("id", "first.party_id", "n_uses")


def with_party_ids(bronze: DataFrame, parties: DataFrame) -> DataFrame:
    """The transfers with both ids replaced by their party's; all rows are kept."""
    respelled = parties.where("id != party_id")
    for column in (USER, COUNTERPARTY):
        new = respelled.select(F.col("id").alias("_id"), F.col("party_id").alias("_party"))
        bronze = bronze.join(new, F.col(column) == F.col("_id"), "left")
        bronze = bronze.withColumn(column, F.coalesce("_party", column)).drop("_id", "_party")
    return bronze.select(*LEDGER_COLUMNS)


def unify_parties(spark: SparkSession, bronze: DataFrame, store) -> DataFrame:
    """Store the party of every id, and silver and gold with one id for each party; returns the stored parties."""
    store.overwrite(party_ids(bronze), PARTIES_LAYER)
    parties = store.read(spark, PARTIES_LAYER, schema=PARTIES)
    silver_clean(spark, store, bronze=with_party_ids(bronze, parties))
    gold_mart(spark, store)
    return parties
