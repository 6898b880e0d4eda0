"""Path keys that name metric rows, such as ``day_team_account/2026-01-05/31/cash``."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

# How each dimension is spelled in a key, and the type that it has in a row.
_ID_SEGMENT = ("[0-9]{1,18}", "bigint")
_SEGMENT_FORMATS = {
    "day": ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "date"),
    "team_id": _ID_SEGMENT,
    "to_team_id": _ID_SEGMENT,
    "shop_id": _ID_SEGMENT,
    "account": ("[^/]*", "string"),
}


@dataclass(frozen=True)
class MetricFamily:
    """The layout of one kind of key. A cell's key is its metric's key, a slash and a measure."""

    name: str
    dimensions: tuple[str, ...]
    measures: tuple[str, ...] = ("debit", "credit", "balance")

    def key(self) -> Column:
        """The key of a row that has this family's dimensions; null if any of them is null."""
        return expr(self._key())

    def row_id(self, *more: str, ambiguous: str = "false") -> str:
        """A SQL expression for a row's primary key: the `metric_id` of its key.

        A row that has a null dimension, or whose key is ``ambiguous``, gets an id of its own,
        from its dimensions and any ``more`` columns that identify it.
        """
        columns = ", ".join([*self.dimensions, *more])
        spelled_out = f"concat('{self.name}', to_json(struct({columns})))"
        return _metric_id_sql(
            f"coalesce(IF({ambiguous}, NULL, {self._key()}), {spelled_out})"
        )

    def parse(self, key: str) -> dict[str, Column]:
        """The typed dimensions in the named column of metric keys or cell keys."""
        return {
            name: expr(
                f"try_cast(split_part({key}, '/', {place}) AS {_SEGMENT_FORMATS[name][1]})"
            )
            for place, name in enumerate(self.dimensions, start=2)
        }

    def is_cell(self, key: str) -> Column:
        """Whether the named column holds a well-formed cell key of this family."""
        spellings = [_SEGMENT_FORMATS[name][0] for name in self.dimensions]
        pattern = "/".join([self.name, *spellings, f"({'|'.join(self.measures)})"])
        # The prefix test is implied by the pattern, but only it can be pushed into a scan.
        matches = col(key).startswith(f"{self.name}/") & col(key).rlike(
            rf"\A{pattern}\z"
        )
        return (
            matches & self.parse(key)["day"].isNotNull()
            if "day" in self.dimensions
            else matches
        )

    def schema(self) -> str:
        """The dimensions with their types, as DDL."""
        return ", ".join(
            f"{name} {_SEGMENT_FORMATS[name][1]}" for name in self.dimensions
        )

    def _key(self) -> str:
        segments = "".join(f", '/', string({name})" for name in self.dimensions)
        return f"concat('{self.name}'{segments})"


TEAM_ACCOUNT = MetricFamily("team_account", ("team_id", "account"))
TEAM_BALANCE = MetricFamily("team", ("team_id",), ("ts", "balance"))
DAY_TEAM_ACCOUNT = MetricFamily("day_team_account", ("day", "team_id", "account"))
DAY_TEAM_TO_TEAM = MetricFamily(
    "day_team_account_toteam", ("day", "team_id", "account", "to_team_id")
)
DAY_SHOP_ACCOUNT = MetricFamily(
    "day_shop_account",
    ("day", "shop_id", "account"),
    ("debit", "credit", "balance", "last_balance"),
)
SHOP_ACCOUNT = MetricFamily("shop_account", ("shop_id", "account"), ("last_updated",))


def metric_id(key: str) -> Column:
    """A stable id for a key: its MD5's first 64 bits, signed, which any database can compute."""
    return expr(_metric_id_sql(key))


def _metric_id_sql(key: str) -> str:
    return f"bigint(conv(left(md5({key}), 16), 16, -10))"
