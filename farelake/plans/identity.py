"""Customer accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.cleanse import label_key
from farelake.operators.components import connected_components

PHONE_DIGITS = 10  # country codes and leading zeros come before these


def customer_identity_groups(customers: DataFrame) -> DataFrame:
    """One row per customer: ``person_id``, the least id among all accounts of that person, and
    ``accounts``, their number.

    Two accounts are linked by equal last ten digits of the phone number or by equal emails,
    trimmed and in lower case; any chain of links makes one person. Each shared phone number or
    email links its accounts to the least id among them, so one that very many accounts share gives
    as many links as it has accounts.
    """
    known = customers.where("customer_id is not null")
    phone = F.when(F.length("phone_number") >= PHONE_DIGITS, F.concat(F.lit("phone "), F.right("phone_number", F.lit(PHONE_DIGITS))))
    address = label_key("email", "lower")
    email = F.when(address != "", F.concat(F.lit("email "), address))
    contacts = known.select("customer_id", F.explode(F.array(phone, email)).alias("contact")).where("contact is not null")
    hubs = contacts.groupBy("contact").agg(F.min("customer_id").alias("src"), F.count("*").alias("holders"))
    links = contacts.join(hubs.where("holders > 1"), "contact").select("src", F.col("customer_id").alias("dst"))
    people = connected_components(links)
    grouped = known.select("customer_id").join(people, known["customer_id"] == people["node"], "left")
    grouped = grouped.select("customer_id", F.coalesce("component", "customer_id").alias("person_id"))
    accounts = grouped.groupBy("person_id").agg(F.count("*").alias("accounts"))
    return grouped.join(accounts, "person_id").select("customer_id", "person_id", "accounts")
