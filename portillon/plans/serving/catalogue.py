"""Registry of the marts that can be paginated, queried or published by name: four gold and twelve profile marts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from portillon.operators.ordering import (
    Order,
    ascending,
    round_for_comparison,
    descending,
)
from portillon.operators.paging import PageIndex
from portillon.plans.cleaning import SERIES_KEY
from portillon.plans.medallion.marts import MARTS, Mart
from portillon.plans.profiles import dashboard, lenient, strict
from portillon.settings import Settings
from portillon.sources.warehouse import Warehouse

_LATEST_SATURATED_ORDER = descending("heure", "int(est_saturation)") + ascending(
    *SERIES_KEY
)

# For each warehouse table set, maps the job that builds a mart to the mart's pagination sort order.
_PROFILE_MARTS = {
    "profiles": {
        strict.profile_frequentation: ascending("ligne", "rank_station_par_ligne"),
        strict.profile_regularite: descending("date_mois")
        + ascending("rang_regularite"),
        strict.profile_evolution: ascending(*SERIES_KEY),
        strict.profile_saturation: _LATEST_SATURATED_ORDER
        + ascending("pct_validations"),
    },
    "lenient": {
        lenient.lenient_top_slots: descending(
            round_for_comparison("pct_validations_avg")
        ),
        lenient.lenient_regularite: descending("mois"),
        lenient.lenient_evolution: ascending(*SERIES_KEY),
        lenient.lenient_saturation: _LATEST_SATURATED_ORDER
        + ascending("pourcentage_validations"),
    },
    "dashboard": {
        dashboard.serving_frequentation: ascending("ligne", "rang_frequentation"),
        dashboard.serving_regularite: descending("mois") + ascending("rang_regularite"),
        dashboard.serving_evolution: ascending("jour_type", "ligne"),
        dashboard.serving_saturation: _LATEST_SATURATED_ORDER
        + ascending("pourcentage_validations"),
    },
}

# These jobs write their mart to storage, even in a trial run, and build it by grouping, so it has no duplicate rows.
_STORED_DISTINCT = {
    strict.profile_frequentation,
    strict.profile_regularite,
    strict.profile_evolution,
    strict.profile_saturation,
    lenient.lenient_top_slots,
    lenient.lenient_regularite,
    lenient.lenient_evolution,
}


@dataclass(frozen=True)
class ServedMart:
    """A mart's pagination order and the functions that read it from a warehouse or compute it in a trial run."""

    name: str
    order: Order
    stored: Callable[[Warehouse], DataFrame]
    computed: Callable[[SparkSession, str, Settings], DataFrame]
    stored_distinct: bool = False

    def rows(
        self, spark: SparkSession, source_dir: str, settings: Settings
    ) -> DataFrame:
        """Read the mart from the configured warehouse, or compute it from the source tables in a trial run."""
        if settings.warehouse_dir:
            return self.stored(Warehouse(spark, settings))
        return self.computed(spark, source_dir, settings)

    def full_order(self, df: DataFrame) -> Order:
        """Return the pagination order with all remaining columns as tiebreakers, so only identical rows tie."""
        sort_expressions = {key.expression for key in self.order}
        return self.order + ascending(
            *[name for name in df.columns if name not in sort_expressions]
        )

    def index(
        self, spark: SparkSession, source_dir: str, settings: Settings
    ) -> PageIndex:
        """Refresh and return the page index. Each mart write produces new file names, which invalidates the index."""
        df = self.rows(spark, source_dir, settings)
        index = PageIndex(
            spark, Warehouse(spark, settings).path("page_indexes", self.name)
        )
        version = min(df.inputFiles(), default="")
        index.refresh(
            df, self.full_order(df), version, stored_distinct=self.stored_distinct
        )
        return index


def _make_gold_mart(mart_cls: type[Mart]) -> ServedMart:
    return ServedMart(
        mart_cls.name,
        mart_cls.serving_order,
        lambda warehouse: warehouse.read("gold", mart_cls.name).select(
            *mart_cls.columns
        ),
        lambda spark, source_dir, settings: mart_cls(settings).from_sources(
            spark, source_dir
        ),
    )


def _make_profile_mart(
    table_set: str, job: Callable[[SparkSession, str], DataFrame], order: Order
) -> ServedMart:
    return ServedMart(
        job.__name__,
        order,
        lambda warehouse: warehouse.table_set(table_set).read(job.__name__),
        lambda spark, source_dir, _settings: job(spark, source_dir),
        job in _STORED_DISTINCT,
    )


SERVED_MARTS = {mart_cls.name: _make_gold_mart(mart_cls) for mart_cls in MARTS} | {
    job.__name__: _make_profile_mart(table_set, job, order)
    for table_set, order_by_job in _PROFILE_MARTS.items()
    for job, order in order_by_job.items()
}


def get_served_mart(name: str) -> ServedMart:
    """Look up a mart by name, raising ``ValueError`` if it is unknown."""
    if name not in SERVED_MARTS:
        raise ValueError(f"unknown mart {name!r}; the marts are {list(SERVED_MARTS)}")
    return SERVED_MARTS[name]
