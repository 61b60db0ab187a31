"""Schemas and column names of the three ledger layers."""

from pyspark.sql.types import DateType, DecimalType, IntegerType, StringType, StructField, StructType

USER = "user_id"
ACCOUNT = "account_id"
COUNTERPARTY = "counterparty_id"
TYPE = "transaction_type"
DATE = "date"
AMOUNT = "amount"
TOTAL = "total_amount"
RANK = "rank"

LEDGER_COLUMNS = (USER, ACCOUNT, COUNTERPARTY, TYPE, DATE, AMOUNT)

# Exact header line every delivered ledger file must start with.
LEDGER_HEADER = ",".join(LEDGER_COLUMNS)

# Longest text the layer tables declare for a column.
TEXT_LIMIT = 255

AMOUNT_TYPE = DecimalType(18, 2)
# What Spark's sum of a DECIMAL(18,2) column yields: ten more integer digits.
TOTAL_TYPE = DecimalType(28, 2)

BRONZE = StructType([StructField(name, StringType(), True) for name in LEDGER_COLUMNS])

SILVER = StructType(
    [
        StructField(USER, StringType(), True),
        StructField(ACCOUNT, StringType(), True),
        StructField(COUNTERPARTY, StringType(), True),
        StructField(TYPE, StringType(), True),
        StructField(DATE, DateType(), True),
        StructField(AMOUNT, AMOUNT_TYPE, True),
    ]
)

GOLD = StructType(
    [
        StructField(USER, StringType(), True),
        StructField(COUNTERPARTY, StringType(), True),
        StructField(TOTAL, TOTAL_TYPE, True),
    ]
)

RANKED_PAIRS = StructType(GOLD.fields + [StructField(RANK, IntegerType(), True)])


def ddl(schema: StructType) -> str:
    """The schema as a DDL string, for readers that take one."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
