"""District data for a run, and the derived datasets shared across jobs."""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barriometer.functions.rates import truncate_to_long
from barriometer.functions.text import normalize_name
from barriometer.operators.containment import ZoneIndex
from barriometer.operators.dissolve import first_per_key, merged_geometry
from barriometer.operators.names import join_by_name
from barriometer.operators.overlay import find_intersecting_zones
from barriometer.operators.shapes import Shapes
from barriometer.runtime import run_concurrently, materialize, small_batches

# Prefix for extra district attributes, to avoid name collisions with job columns.
ATTRIBUTE_PREFIX = "attr_"


def _locked_cached_property(compute: Callable) -> property:
    """Create a thread-safe cached property that is computed once, on first access."""

    @wraps(compute)
    def getter(self: Territory):
        with self._locks[compute]:
            if compute not in self._values:
                self._values[compute] = compute(self)
            return self._values[compute]

    return property(getter)


class Territory:
    """Districts built from ``pieces``: source rows with ``row_id``, ``coddistrit``, ``nombre`` and ``geometry``.

    Each non-null code identifies a district. ``load_census`` is called lazily to get the census rows with their
    ``match_name``. ``scope`` lists additional key columns, such as the town, within which codes and names are matched.
    """

    def __init__(
        self,
        pieces: DataFrame,
        load_census: Callable[[], DataFrame],
        scope: Sequence[str] = (),
    ):
        self.pieces = pieces
        self.scope = list(scope)
        self.keys = [*scope, "coddistrit"]
        self._census = load_census
        self._values = {}
        self._locks = defaultdict(threading.Lock)

    @_locked_cached_property
    def districts(self) -> DataFrame:
        """One row per district, with each attribute's first non-null value and the number of ``source_rows``."""
        return first_per_key(
            self.pieces.drop("geometry"),
            self.keys,
            "row_id",
            F.expr("count(1) AS source_rows"),
        )

    @_locked_cached_property
    def census_lines(self) -> DataFrame:
        """The census rows, excluding footnotes, with the ``match_name`` join key."""
        return self._census()

    @_locked_cached_property
    def populated(self) -> DataFrame:
        """The districts joined to their first matching census row, with ``population`` truncated to an integer."""
        districts = self.districts.withColumn("match_name", normalize_name("nombre"))
        population_columns = [
            name for name in self.census_lines.columns if name.startswith("poblacion_")
        ]
        census_rows = self.census_lines.selectExpr(
            *self.scope, "match_name", "row_id AS census_row_id", *population_columns
        )
        joined = join_by_name(districts, census_rows, "census_row_id", self.scope)
        return materialize(
            joined.withColumn("population", truncate_to_long("poblacion_2024"))
        )

    @_locked_cached_property
    def shapes(self) -> Shapes:
        """The decoded district polygons."""
        return Shapes.of(self.pieces, self.keys)

    @_locked_cached_property
    def index(self) -> ZoneIndex:
        """The spatial index for point-in-polygon lookups against the districts."""
        return ZoneIndex.of(self.shapes, self.scope)

    @_locked_cached_property
    def geometry(self) -> DataFrame:
        """The dissolved geometry of each district that has one."""
        with small_batches(self.pieces.sparkSession):
            return materialize(merged_geometry(self.shapes))

    @_locked_cached_property
    def borders(self) -> DataFrame:
        """The adjacency edge list: codes ``a`` and ``b`` of districts that touch or overlap, with ``a < b``."""
        pairs = find_intersecting_zones(self.shapes, "a.coddistrit < b.coddistrit")
        return materialize(pairs.selectExpr("a.coddistrit AS a", "b.coddistrit AS b"))

    def indexed_and_populated(self) -> tuple[ZoneIndex, DataFrame]:
        """Compute :attr:`index` and :attr:`populated` concurrently and return both."""
        return tuple(
            run_concurrently(
                self.pieces.sparkSession, lambda: self.index, lambda: self.populated
            )
        )
