"""Who paid whom: the ledger's two directions read as payments, and money going round in rings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.clean import SILVER_SQL
from ledgerflow.schemas import AMOUNT, COUNTERPARTY, DATE, TYPE, USER
from ledgerflow.session import materialize, scratch_path

PAYER = "payer_id"
PAYEE = "payee_id"
OUTGOING = "outgoing"
INCOMING = "incoming"

PAYMENTS_SQL = f"""
SELECT CASE transaction_type WHEN 'outgoing' THEN user_id ELSE counterparty_id END AS payer_id,
       CASE transaction_type WHEN 'outgoing' THEN counterparty_id ELSE user_id END AS payee_id, date, amount
FROM ({SILVER_SQL}) AS silver
WHERE transaction_type IN ('incoming', 'outgoing') AND user_id IS NOT NULL AND counterparty_id IS NOT NULL
"""

TRANSFER_RINGS_SQL = f"""
WITH paid AS (
  SELECT payer_id, payee_id, CAST(sum(amount) AS DECIMAL(28,2)) AS total
  FROM ({PAYMENTS_SQL}) AS payments GROUP BY payer_id, payee_id)
SELECT ab.payer_id AS a_id, bc.payer_id AS b_id, ca.payer_id AS c_id,
       ab.total AS ab_total, bc.total AS bc_total, ca.total AS ca_total
FROM paid AS ab
JOIN paid AS bc ON bc.payer_id = ab.payee_id
JOIN paid AS ca ON ca.payer_id = bc.payee_id AND ca.payee_id = ab.payer_id
WHERE ab.payer_id < bc.payer_id AND ab.payer_id < ca.payer_id AND bc.payer_id <> ca.payer_id
"""


def directed_transfers(silver: DataFrame) -> DataFrame:
    """The transfers with a known direction: payer_id, payee_id, date, amount, and ``sent``, whether the payer recorded it."""
    sent = F.col(TYPE) == OUTGOING
    return silver.where(F.col(TYPE).isin(INCOMING, OUTGOING)).select(
        F.when(sent, F.col(USER)).otherwise(F.col(COUNTERPARTY)).alias(PAYER),
        F.when(sent, F.col(COUNTERPARTY)).otherwise(F.col(USER)).alias(PAYEE),
        DATE,
        AMOUNT,
        sent.alias("sent"),
    )


def payments(silver: DataFrame) -> DataFrame:
    """One row per transfer with a known direction and two ids: payer_id, payee_id, date, amount."""
    return directed_transfers(silver).where(F.col(PAYER).isNotNull() & F.col(PAYEE).isNotNull()).drop("sent")


def _bit_of(party: str) -> Column:
    """Which of 64 bits stands for a party; several parties share one."""
    return F.pmod(F.hash(party), F.lit(64))


def transfer_rings(silver: DataFrame) -> DataFrame:
    """Rings of three parties: a paid b, b paid c and c paid a, each with the total of all its payments.

    ``a_id`` is the smallest id; the opposite direction is a ring of its own.

    Payments are summed per (payer, payee) first.  Each ring is then found from the one of its parties
    that pays the fewest others: pairs of payments are formed only there, and no
    party has more than about the square root of all links to payees that pay at least as many as itself.
    So a hub, however large, never pairs up its own payments.

    Most of these pairs are not closed by a third payment.  Each payer's payees are marked in the 64 bits of one
    number, which shows for most open pairs that the payment is missing, before they are shuffled to look for it.
    """
    spark = silver.sparkSession
    folder = scratch_path(spark, "rings")
    paid = payments(silver).where(F.col(PAYER) != F.col(PAYEE)).groupBy(PAYER, PAYEE).agg(F.sum(AMOUNT).alias("total"))
    paid = materialize(paid, f"{folder}/paid")
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), _bit_of(PAYEE))
    payers = paid.groupBy(F.col(PAYER).alias("party")).agg(F.count(F.lit(1)).alias("n"), F.bit_or(mark).alias("payees"))
    # Stored, so that the joins below can split a hub's payments over tasks.
    payers = materialize(payers, f"{folder}/payers")

    # Who never pays is in no ring, so these joins may drop payments.
    paid = paid.join(payers.select(F.col("party").alias(PAYER), F.col("n").alias(f"{PAYER}_n")), PAYER)
    paid = paid.join(payers.select(F.col("party").alias(PAYEE), F.col("n").alias(f"{PAYEE}_n"), "payees"), PAYEE)
    paid = materialize(paid, f"{folder}/ranked")
    payer, payee = (F.struct(F.col(f"{end}_n").alias("n"), F.col(end).alias("id")) for end in (PAYER, PAYEE))
    from_quiet = payer < payee
    gives = paid.where(from_quiet).select(F.col(PAYER).alias("x"), F.col(PAYEE).alias("y"), F.col("total").alias("xy"), F.col("payees").alias("y_payees"))
    takes = paid.where(~from_quiet).select(F.col(PAYEE).alias("x"), F.col(PAYER).alias("z"), F.col("total").alias("zx"))
    closing = paid.select(F.col(PAYER).alias("y"), F.col(PAYEE).alias("z"), F.col("total").alias("yz"))
    may_close = F.getbit("y_payees", _bit_of("z")) == 1
    rings = gives.join(takes, "x").where("y != z").where(may_close).drop("y_payees").join(closing, ["y", "z"])

    # Turn every ring so that it begins with its smallest id; a row compares by its first field.
    turns = [("x", "y", "z", "xy", "yz", "zx"), ("y", "z", "x", "yz", "zx", "xy"), ("z", "x", "y", "zx", "xy", "yz")]
    names = ("a_id", "b_id", "c_id", "ab_total", "bc_total", "ca_total")
    turned = F.least(*[F.struct(*[F.col(c).alias(n) for c, n in zip(turn, names)]) for turn in turns])
    return rings.select(turned.alias("ring")).select("ring.*")
