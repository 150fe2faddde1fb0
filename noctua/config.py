"""One configuration object for table names, thresholds and storage roots.

Every job takes its table names from here, so a deployment can move the layers
to another catalog or database without touching the transformations.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class NocConfig:
    # Catalog of the namespaces below; None means the session's current one.
    catalog: str | None = None
    # Namespaces (databases) of the three medallion layers.
    bronze_db: str = "bronze"
    silver_db: str = "silver"
    gold_db: str = "gold"
    # Table and view names inside those namespaces.
    bronze_table: str = "tickets_noc"
    silver_table: str = "tickets_noc"
    gold_table: str = "decision_cuadrilla"
    queue_view: str = "notificaciones_whatsapp"
    outbox_table: str = "outbox_notificaciones"
    audit_table: str = "envios_whatsapp"
    metrics_table: str = "metricas_modelo"
    # Storage format of written tables (Delta when its jar is on the classpath).
    table_format: str = "parquet"
    # Optional folder where the landing CSV area lives; None keeps it under
    # the warehouse directory.
    landing_dir: str | None = None
    # Optional root for saved model versions; None keeps it under the warehouse.
    model_root: str | None = None
    # Decision-rule and notification thresholds.
    battery_max_volts: float = 50.0
    wait_min_sector_nodes: int = 2
    notify_min_customers: int = 2000
    # Lenient typing turns unparsable text into NULL; strict typing fails the job.
    strict_bronze: bool = False
    # Comments written on the tables; each names its upstream source.
    comments: dict = field(default_factory=lambda: {
        "bronze": "Bronze - raw NOC tickets typed from the landing export. Upstream: landing area",
        "silver": "Silver - cleaned NOC tickets with features. Upstream: {bronze}",
        "gold": "Gold - per-ticket crew decision with sector statistics. Upstream: {silver}",
    })

    def namespace(self, db: str) -> str:
        """A database name with the catalog in front when one is set."""
        return f"{self.catalog}.{db}" if self.catalog else db

    def qualified(self, layer: str) -> str:
        """Qualified name of a layer table: ``db.table``, after the catalog if one is set."""
        names = {
            "bronze": (self.bronze_db, self.bronze_table),
            "silver": (self.silver_db, self.silver_table),
            "gold": (self.gold_db, self.gold_table),
            "queue": (self.gold_db, self.queue_view),
            "outbox": (self.gold_db, self.outbox_table),
            "audit": (self.gold_db, self.audit_table),
            "metrics": (self.gold_db, self.metrics_table),
        }
        db, table = names[layer]
        return f"{self.namespace(db)}.{table}"

    def comment(self, layer: str) -> str:
        return self.comments[layer].format(
            bronze=self.qualified("bronze"), silver=self.qualified("silver"))

    def with_(self, **changes) -> "NocConfig":
        return replace(self, **changes)


DEFAULT = NocConfig()
