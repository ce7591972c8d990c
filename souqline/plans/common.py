"""Definitions shared by the report jobs: status lists, valid rows, agent names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souqline.functions.text import has_value, norm
from souqline.functions.numbers import count_if
from souqline.operators.joins import unique_lookup

# Lead statuses in report order: output column and the normalised status.
LEAD_STATUSES = (
    ("won", "WON"),
    ("super_hot", "SUPER HOT"),
    ("hot", "HOT"),
    ("warm", "WARM"),
    ("cold", "COLD"),
    ("booking", "BOOKING"),
    ("whats_app_engage", "WHATS APP ENGAGE"),
)
POTENTIAL_STATUSES = ("SUPER HOT", "HOT", "WARM")

# Languages and call outcomes the quality report breaks leads down by.
LANGUAGES = ("MALAYALAM", "HINDI", "ARABIC", "TAMIL", "ENGLISH", "URDU")
CALL_STATUSES = (("answered", "ANSWERED"), ("not_answered", "NOT ANSWERED"),
                 ("not_valid", "NOT VALID"))

# Order countries (the order-list tab names).
ORDER_COUNTRIES = ("KSA", "UAE", "QATAR", "BAHRAIN")

# Default report day and as-of instant of the sheet reports.
DEFAULT_DAY = "2026-06-30"


def status_counts(status: Column) -> list[Column]:
    """One count per lead status, named as in LEAD_STATUSES."""
    return [count_if(status == value).alias(name) for name, value in LEAD_STATUSES]


def valid_lead(leads_agent_checked: bool = True, profile: str = "strict") -> Column:
    """A lead on the LEAD path with a real phone (and agent, when checked)."""
    cond = (norm("customer_path") == "LEAD") & has_value("phone_1", profile)
    if leads_agent_checked:
        cond = cond & has_value("agent", profile)
    return cond


def agent_name_map(roster: DataFrame) -> DataFrame:
    """(name, agent): normalised roster names and aliases to the canonical agent.

    A name that belongs to two agents maps to neither.
    """
    own = roster.select(norm("agent").alias("name"), F.col("agent"))
    aliases = (roster.select(F.explode("aliases").alias("alias"), "agent")
                     .select(norm("alias").alias("name"), "agent"))
    names = own.unionByName(aliases).filter(F.col("name") != "").distinct()
    return unique_lookup(names, "name", "agent")


def sales_agents(roster: DataFrame) -> DataFrame:
    return roster.filter(F.col("department") == "SALES")
