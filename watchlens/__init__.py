"""watchlens: video viewing-log analytics on Spark.

The library turns a log of who watched which video, for how long and how much
of it they skipped, into the tables behind a viewing dashboard: per-video and
per-viewer summaries, daily trends, heatmap cells and grids, distributions,
rankings, cohorts, A/B comparisons and models.  Every operator is a function
from DataFrame to DataFrame built from Spark's own relational operators, so the
optimizer prunes columns, pushes filters into the scan and splits every
aggregate into a map-side and a reduce-side half.

Sub-packages:

* ``functions``  column expressions (segments, scores, id tidying)
* ``sources``    table, CSV/JSON log and upload readers, the generated sample
* ``operators``  enrichment, filters, aggregates, rankings, reshaping,
                 distributions, cleaning, patterns, experiments, sketches
* ``plans``      multi-step jobs: the dashboard report, exports, incremental
                 table maintenance, and the named queries
* ``streaming``  Structured Streaming jobs over the view-record stream
* ``sinks``      CSV and JSON Lines export with exact round trips
* ``models``     pyspark.ml prediction, clustering and recommendation
"""

from watchlens.columns import (
    ENRICHED_COLUMNS,
    INPUT_COLUMNS,
    STORED_COLUMNS,
)

__all__ = ["ENRICHED_COLUMNS", "INPUT_COLUMNS", "STORED_COLUMNS"]
