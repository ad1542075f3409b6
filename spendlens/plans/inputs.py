"""Shared job utilities: source table access, common transformations and result formatting."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from spendlens.config import DEFAULTS, Config
from spendlens.operators.allocation.estimates import (
    Lookback,
    active_campaigns,
    get_portfolio_members,
)
from spendlens.operators.attribution.credit import compute_touch_credits
from spendlens.operators.campaigns import CAMPAIGN_DAY_KEY, RATIOS, campaign_days
from spendlens.operators.finance.costs import COSTED_COLUMNS, with_ledger_costs
from spendlens.operators.finance.returns import with_returns
from spendlens.period import ALL_TIME, Period
from spendlens.session import checkpoint_df, run_concurrently
from spendlens.sources.paths import exists
from spendlens.sources.schemas import MEASURES, WAREHOUSE_SOURCES, get_schema
from spendlens.sources.tables import (
    read_ledger,
    read_optional_table,
    read_table,
    get_table_path,
)
from spendlens.sources.warehouse import Warehouse


@dataclass(frozen=True)
class JobInputs:
    """Lazy access to the tables in ``data_dir``, filtered to ``period``.

    The directory contains either raw source tables or a warehouse. Warehouse reads include synced days and use the
    stored campaign-days instead of recomputing them.
    """

    spark: SparkSession
    data_dir: str
    config: Config = DEFAULTS
    period: Period = ALL_TIME

    def table(self, table_name: str) -> DataFrame:
        return self._open(table_name, read_table)

    def optional_table(self, table_name: str) -> DataFrame:
        return self._open(table_name, read_optional_table)

    def loaded_into(self, warehouse: Warehouse) -> JobInputs:
        """Load all raw tables into ``warehouse`` and return inputs backed by it. Only campaign reports are required."""
        raw_inputs = replace(self, period=ALL_TIME)
        sources = {
            table_name: raw_inputs.optional_table(table_name)
            for table_name in WAREHOUSE_SOURCES
        }
        ledger_df = sources["product_costs"].select(raw_inputs.ledger.columns)
        sources |= {"campaign_reports": raw_inputs.reports, "product_costs": ledger_df}
        run_concurrently(
            self.spark,
            partial(warehouse.load, sources),
            partial(warehouse.keep_settings, raw_inputs.settings),
        )
        return replace(self, data_dir=warehouse.folder)

    @cached_property
    def warehouse(self) -> Warehouse | None:
        """The warehouse in ``data_dir``, or ``None`` if it is missing or raw campaign reports are also present."""
        warehouse = Warehouse(self.spark, self.data_dir)
        is_warehouse = warehouse.exists() and not exists(
            self.spark, get_table_path(self.data_dir, "campaign_reports", "*")
        )
        return warehouse if is_warehouse else None

    @cached_property
    def reports(self) -> DataFrame:
        return self.table("campaign_reports")

    @cached_property
    def touchpoints(self) -> DataFrame:
        return self.table("touchpoints")

    @cached_property
    def settings(self) -> DataFrame:
        return self.optional_table("campaign_settings")

    @cached_property
    def ledger(self) -> DataFrame:
        if self.warehouse:
            return self.warehouse.ledger(self.period)
        return self.period.restrict(read_ledger(self.spark, self.data_dir))

    @cached_property
    def days(self) -> DataFrame:
        if self.warehouse:
            stored_df = self.warehouse.campaign_days.read(self.period)
            return stored_df.select(
                *CAMPAIGN_DAY_KEY, "campaign_type", *MEASURES, *RATIOS
            )
        return campaign_days(self.reports)

    @cached_property
    def stored_days(self) -> DataFrame:
        """``days``, materialized for repeated reads."""
        return self.days if self.warehouse else checkpoint_df(self.days)

    @cached_property
    def costed_days(self) -> DataFrame:
        return self.with_costs(self.days.select(*COSTED_COLUMNS))

    @cached_property
    def returns(self) -> DataFrame:
        return with_returns(self.costed_days, self.config.finance)

    @cached_property
    def lookback(self) -> Lookback:
        return Lookback.of(
            self.days if self.warehouse else self.reports, self.config.allocation
        )

    @cached_property
    def active_campaigns(self) -> DataFrame:
        return active_campaigns(self.days, self.lookback)

    @cached_property
    def portfolio_members(self) -> DataFrame:
        return get_portfolio_members(
            self.active_campaigns, self.table("campaign_settings")
        )

    def with_costs(self, daily_df: DataFrame) -> DataFrame:
        return with_ledger_costs(
            daily_df, self.ledger, self.settings, self.config.finance
        )

    def credits(self, *columns: str) -> DataFrame:
        return compute_touch_credits(
            self.touchpoints, *columns, config=self.config.attribution
        )

    def _open(
        self, table_name: str, read_raw: Callable[[SparkSession, str, str], DataFrame]
    ) -> DataFrame:
        if self.warehouse and table_name in WAREHOUSE_SOURCES:
            return self.warehouse.read(table_name, self.period)
        if self.warehouse and table_name == "campaign_settings":
            return self.warehouse.settings()
        df = read_raw(self.spark, self.data_dir, table_name)
        date_column = get_schema(table_name).date_column
        return self.period.restrict(df, date_column) if date_column else df


def format_result(df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns (all by default), casting decimals to doubles."""
    dtypes = dict(df.dtypes)
    return df.selectExpr(
        *(
            f"double({name}) AS {name}" if dtypes[name].startswith("decimal") else name
            for name in columns or dtypes
        )
    )
