"""Read the silver tables used by gold jobs and reports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barriometer.functions.crs import WGS84, get_crs
from barriometer.functions.rates import per_capita_rate_or_zero
from barriometer.functions.sql import quoted
from barriometer.functions.text import fold_category, fold_category_compact
from barriometer.kernels.files import exists
from barriometer.operators.breakdown import Breakdown
from barriometer.operators.geometry import encode_geometry, reproject
from barriometer.operators.joins import attach_measures, union_all
from barriometer.operators.names import with_match_name
from barriometer.operators.proximity import with_site
from barriometer.plans.territory import ATTRIBUTE_PREFIX, Territory
from barriometer.runtime import run_concurrently, materialize, repartition_small_scan
from barriometer.sources.bronze import land_downloads
from barriometer.sources.files import qualify_path
from barriometer.sources.parquet import read_table, require_columns
from barriometer.sources.versions import resolve_table_path

LAYERS = ("health_centres", "schools", "social_centres", "housing")
SHORT_NAMES = {
    "health_centres": "health",
    "schools": "schools",
    "social_centres": "social",
    "housing": "housing",
}
# The column of each gold table that holds a district's total.
TOTAL_COLUMNS = {
    "health_centres": "num_hospitales",
    "schools": "num_colegios",
    "social_centres": "centros_totales",
    "housing": "num_viviendas",
}
_PIECE_COLUMNS = ("row_id", "coddistrit", "nombre", "codmuni", "geometry")
_CONTENT_COLUMNS = {"geojson_files": "file_text", "census_workbooks": "file_bytes"}

# The expected categories of each breakdown, mapped to their count columns.
REGIME = Breakdown(
    "regimen",
    fold_category,
    {
        "PUBLICO": "num_publicos",
        "PRIVADO": "num_privados",
        "CONCERTADO": "num_concertados",
    },
)
PROMOTER = Breakdown(
    "tipopromo",
    fold_category_compact,
    {"PUBLICA": "num_publicas", "PRIVADA": "num_privadas"},
)
USE = Breakdown(
    "uso", fold_category_compact, {"ALQUILER": "num_alquiler", "VENTA": "num_venta"}
)
AUDIENCE = Breakdown(
    "colectivo",
    F.col,
    {"juventud": "num_juv", "mayores": "num_may", "general": "num_gen"},
)


class Silver:
    """Reader for a folder that stores each table as ``NAME.parquet`` or ``NAME``.

    If a ``gold`` folder is given, facility counts per district are read from it instead of recomputed. ``in_degrees``
    reprojects the districts to EPSG:4326, for jobs that need geographic coordinates or geodesic measurements.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gold: str | None = None,
        in_degrees: bool = False,
    ):
        self.spark = spark
        self.gold = gold
        self.in_degrees = in_degrees
        # A versioned folder may hold manually maintained tables, such as the aliases, alongside its versions.
        self._folders = list(
            dict.fromkeys(
                [qualify_path(spark, folder), resolve_table_path(spark, folder)]
            )
        )

    def path(self, name: str) -> str:
        """Resolve the path of the named table."""
        *candidates, fallback = (
            f"{folder}/{name}{suffix}"
            for folder in self._folders
            for suffix in (".parquet", "")
        )
        return next(filter(exists, candidates), fallback)

    def has(self, name: str) -> bool:
        """Return whether the named table exists."""
        return exists(self.path(name))

    def table(self, name: str, *columns: str) -> DataFrame:
        """Read a table, optionally selecting the given columns. Raise an error if any are missing."""
        return read_table(self.spark, self.path(name), columns)

    def landed(self, *names: str) -> str:
        """Write the files in the named download tables to a new bronze folder and return its path."""
        return land_downloads(
            *(self.table(name, "file_path", _CONTENT_COLUMNS[name]) for name in names)
        )

    def census(self, name: str, *required_columns: str) -> DataFrame:
        """Read a census table, dropping footnote rows and adding the ``match_name`` join key."""
        self.table(name, "row_id", "distrito", *required_columns)
        return with_match_name(
            self.table(name), self.table("name_aliases", "census_name", "district_name")
        )

    @cached_property
    def territory(self) -> Territory:
        """The territory built from the districts table, with all its attributes. The census is loaded lazily."""
        districts = self.table("districts")
        require_columns(districts, _PIECE_COLUMNS, self.path("districts"))
        extra_columns = (
            F.col(quoted(name)).alias(ATTRIBUTE_PREFIX + name)
            for name in districts.columns
            if name.lower() not in _PIECE_COLUMNS
        )
        pieces = districts.select(*_PIECE_COLUMNS, *extra_columns)
        load_census = partial(self.census, "census_rows", "poblacion_2024")
        return Territory(reproject(pieces) if self.in_degrees else pieces, load_census)

    def facilities(
        self, *columns: str, layers: Sequence[str] = LAYERS, epsg: int = WGS84
    ) -> DataFrame:
        """Union the given layers, returning ``layer``, the given columns, and ``geometry`` reprojected to ``epsg``."""
        layer_dfs = (
            encode_geometry(reproject(self.table(layer, *columns, "geometry"), epsg))
            for layer in layers
        )
        return union_all(
            [
                df.selectExpr(f"'{layer}' AS layer", "*")
                for layer, df in zip(layers, layer_dfs)
            ]
        )

    def homes(self, *columns: str) -> DataFrame:
        """Return deduplicated homes with ``objectid``, the given columns and ``geometry``.

        Repeated rows for a home are assumed to be exact duplicates.
        """
        return self.table(
            "housing", *dict.fromkeys(["objectid", *columns, "geometry"])
        ).distinct()

    def home_sites(self) -> DataFrame:
        """Return homes deduplicated by ``objectid``, with ``lon`` and ``lat`` (null if a home has no location)."""
        return with_site(self.table("housing", "objectid", "geometry")).dropDuplicates(
            ["objectid"]
        )

    def home_districts(self) -> DataFrame:
        """Return distinct (``objectid``, ``coddistrit``) pairs of homes and the districts that contain them."""
        homes = repartition_small_scan(self.table("housing", "objectid", "geometry"))
        return materialize(
            self.territory.index.tally(homes, by=["objectid"]).drop("facilities")
        )

    def facility_counts(self) -> DataFrame:
        """Return the districts with their population and a count column per layer, matching the gold totals."""
        territory = self.territory
        epsg = get_crs(self.territory.pieces)
        if self.gold:
            gold_totals = [
                read_table(self.spark, f"{self.gold}/{layer}").selectExpr(
                    "coddistrit", f"{total_column} AS {layer}"
                )
                for layer, total_column in TOTAL_COLUMNS.items()
            ]
            return materialize(
                attach_measures(
                    territory.populated, gold_totals, territory.keys
                ).fillna(0, list(LAYERS))
            )

        def load_eligible_facilities() -> DataFrame:
            social_df = self.facilities(
                "colectivo", layers=["social_centres"], epsg=epsg
            )
            other_df = self.facilities(
                layers=[layer for layer in LAYERS if layer != "social_centres"],
                epsg=epsg,
            )
            return repartition_small_scan(
                other_df.union(
                    social_df.where(f"colectivo IN {tuple(AUDIENCE.columns)}").drop(
                        "colectivo"
                    )
                )
            )

        (index, districts), features = run_concurrently(
            self.spark, territory.indexed_and_populated, load_eligible_facilities
        )
        counts = (
            index.tally(features, by=["layer"])
            .groupBy("coddistrit")
            .agg(
                *(
                    F.expr(f"sum(if(layer = '{layer}', facilities, 0)) AS {layer}")
                    for layer in LAYERS
                )
            )
        )
        return materialize(
            districts.join(counts, "coddistrit", "left").fillna(0, list(LAYERS))
        )

    def indicators(self, *columns: str) -> DataFrame:
        """Return the ``facilities`` count and ``rate`` per 10,000 inhabitants for each ``layer`` and district."""
        id_columns = ["coddistrit", "nombre", "codmuni", "population", *columns]
        unpivoted = self.facility_counts().unpivot(
            id_columns, list(LAYERS), "layer", "facilities"
        )
        return unpivoted.select(
            "layer",
            *id_columns,
            "facilities",
            per_capita_rate_or_zero("facilities", "population").alias("rate"),
        )
