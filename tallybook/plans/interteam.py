"""Queries on inter-team payables and receivables."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.operators.ledger import interteam
from tallybook.operators.ledger.metrics import daily_team_to_team_account
from tallybook.plans.inputs import read_postings
from tallybook.rules import PAYABLE, RECEIVABLE
from tallybook.session import materialize


def payable_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each team's daily payables against the counterparty's receivables."""
    team_to_team = daily_team_to_team_account(read_postings(spark, data_dir))
    return interteam.mirror_differences(team_to_team, PAYABLE)


def receivable_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each team's daily receivables against the counterparty's payables."""
    team_to_team = daily_team_to_team_account(read_postings(spark, data_dir))
    return interteam.mirror_differences(team_to_team, RECEIVABLE)


def interteam_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payable, receivable and net payable for each debtor-creditor pair."""
    return interteam.positions(interteam.debt_postings(read_postings(spark, data_dir)))


def interteam_unmatched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose payable and receivable sides do not match."""
    return interteam.unmatched_transactions(
        interteam.debt_postings(read_postings(spark, data_dir))
    )


def interteam_netting_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group teams into connected components of the debt graph, with each team's net position."""
    return interteam.netting_groups(_read_outstanding_debts(spark, data_dir))


def interteam_debt_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find debts that form cycles and could be offset without a cash transfer."""
    return interteam.debt_cycles(_read_outstanding_debts(spark, data_dir))


def _read_outstanding_debts(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(interteam.outstanding_debts(read_postings(spark, data_dir)))
