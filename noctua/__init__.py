"""noctua: network fault-ticket analytics on Spark.

Landing ticket exports are typed into a bronze table, cleaned into silver and
enriched into gold, where every ticket gets a recommendation: dispatch a crew,
wait for self-recovery, or send an urgent technician. On top of gold the
package offers dashboard KPIs, a prioritised notification queue with an
idempotent send log, data profiling and a ``pyspark.ml`` action classifier.

Everything is written as DataFrame plans so Catalyst can prune, push down and
pick join strategies; only the ``plans`` and ``streaming`` modules run actions.
"""

from noctua.config import NocConfig

__all__ = ["NocConfig"]
__version__ = "0.1.0"
