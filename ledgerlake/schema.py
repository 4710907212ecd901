"""Declared schemas of the ten banking tables and the raw transaction feed.

Keys are 64-bit so that ids keep growing with the data. ``WIDTHS`` holds the
declared text widths (in characters) that the width check enforces, and
``FOREIGN_KEYS`` the twelve references between tables.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

TABLE_DDL = {
    "currency": "id BIGINT, name STRING, exchange2_rub DOUBLE, available BIGINT",
    "client": ("id BIGINT, name STRING, email STRING, confirmed BOOLEAN, phone_number STRING, "
               "date_birth DATE, passport_num STRING, password_hash STRING, secret_q_hash STRING"),
    "account": ("id BIGINT, number STRING, balance BIGINT, blocked BOOLEAN, inn STRING, "
                "bik STRING, id_currency BIGINT"),
    "credit": ("id BIGINT, sum INT, interest_rate DOUBLE, payment_month INT, date_start DATE, "
               "date_end DATE, id_account BIGINT"),
    "deposit": ("id BIGINT, sum INT, interest_rate DOUBLE, date_start DATE, date_end DATE, "
                "id_account BIGINT"),
    "accountclient": "id BIGINT, id_account BIGINT, id_client BIGINT",
    "card": ("id BIGINT, type SMALLINT, number_hash STRING, pin_hash STRING, code_hash STRING, "
             "date_hash STRING"),
    "accountcard": "id BIGINT, id_account BIGINT, id_card BIGINT",
    "currencycard": "id BIGINT, id_currency BIGINT, id_card BIGINT",
    "operation": ("id BIGINT, amount INT, place STRING, date DATE, blocked BOOLEAN, "
                  "id_currency BIGINT, id_account BIGINT, id_card BIGINT"),
}

BANK_TABLES = tuple(TABLE_DDL)

# Declared text widths, in characters: (table, column) -> width.
WIDTHS = {
    ("client", "name"): 30,
    ("client", "email"): 50,
    ("client", "phone_number"): 11,
    ("client", "passport_num"): 11,
    ("client", "password_hash"): 50,
    ("client", "secret_q_hash"): 90,
    ("currency", "name"): 5,
    ("account", "number"): 22,
    ("account", "inn"): 10,
    ("account", "bik"): 9,
    ("card", "number_hash"): 30,
    ("card", "pin_hash"): 30,
    ("card", "code_hash"): 30,
    ("card", "date_hash"): 30,
    ("operation", "place"): 100,
}

# The twelve foreign keys: (child table, column, parent table); each refers to the parent's id.
FOREIGN_KEYS = (
    ("account", "id_currency", "currency"),
    ("credit", "id_account", "account"),
    ("deposit", "id_account", "account"),
    ("accountclient", "id_account", "account"),
    ("accountclient", "id_client", "client"),
    ("accountcard", "id_account", "account"),
    ("accountcard", "id_card", "card"),
    ("currencycard", "id_currency", "currency"),
    ("currencycard", "id_card", "card"),
    ("operation", "id_currency", "currency"),
    ("operation", "id_account", "account"),
    ("operation", "id_card", "card"),
)

# Header names of the CSV transaction feed, in the order the feed table stores them.
FEED_HEADERS = (
    "TransactionID", "CustomerID", "CustomerDOB", "CustGender", "CustLocation",
    "CustAccountBalance", "TransactionDate", "TransactionTime", "TransactionAmount (INR)",
)
# Column names of the stored feed, one per header above.
FEED_COLUMNS = (
    "transaction_id", "customer_id", "customer_dob", "cust_gender", "cust_location",
    "cust_account_balance", "transaction_date", "transaction_time", "transaction_amount_inr",
)
FEED_DDL = "row_pos BIGINT, " + ", ".join(f"{c} STRING" for c in FEED_COLUMNS)


def table_schema(name: str) -> StructType:
    return StructType.fromDDL(TABLE_DDL[name])


def columns_of(name: str) -> list[str]:
    return [f.name for f in table_schema(name).fields]


def fk_closure(names) -> list[str]:
    """The named tables plus, repeatedly, every table whose foreign key points into the set."""
    result = [n for n in BANK_TABLES if n in set(names)]
    changed = True
    while changed:
        changed = False
        for child, _, parent in FOREIGN_KEYS:
            if parent in result and child not in result:
                result.append(child)
                changed = True
    return result
