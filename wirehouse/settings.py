"""Settings for the service and its jobs, loaded from a TOML file."""

import tomllib
from dataclasses import astuple, dataclass, field, fields
from pathlib import Path
from typing import NamedTuple, Self

START_POSITIONS = ("earliest", "latest")
TOPIC_KINDS = ("kafka", "folder")
DATED_TIERS = ("hot", "warm", "cold", "archive")
# Formats that round-trip all values losslessly.
FILE_FORMATS = ("parquet", "orc", "avro")


def _require_one_of(setting: str, value: str, choices: tuple[str, ...]) -> None:
    if value not in choices:
        raise ValueError(
            f"{setting} must be one of {', '.join(choices)}, not {value!r}"
        )


@dataclass(frozen=True)
class SparkSettings:
    """Spark session settings. `conf` holds arbitrary Spark properties."""

    app_name: str = "wirehouse"
    conf: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class TopicSettings:
    """Source topic settings.

    `address` is a list of Kafka bootstrap servers or a directory of Parquet records. `options` are
    passed through to the Spark source, for example to limit the batch size.
    """

    kind: str = "kafka"
    address: str = "localhost:9092"
    name: str = "raw_news"
    options: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        _require_one_of("topic.kind", self.kind, TOPIC_KINDS)


@dataclass(frozen=True)
class ConsumerSettings:
    """Consumer group, starting offsets and trigger interval.

    Without a `batch_interval`, a run processes the available records and then stops.
    """

    group: str = "news_storage_consumer"
    start: str = "latest"
    batch_interval: str | None = "10 seconds"

    def __post_init__(self) -> None:
        _require_one_of("consumer.start", self.start, START_POSITIONS)


class WriteFormat(NamedTuple):
    """A table's file format and compression codec."""

    file_format: str = "parquet"
    compression: str = "snappy"


@dataclass(frozen=True)
class StorageSettings:
    """Table, directory and checkpoint locations. `key_buckets` cannot change once tables exist.

    `user_table` is the catalog name of the user-managed table for `ingest-user-table`. `tier_format`
    and `tier_compression` are keyed by tier name.
    """

    base_path: str = "/data/news"
    namespace: str = "news"
    analytical_table: str = "articles"
    hot_table: str = "news_articles"
    user_table: str = ""
    key_buckets: int = 64
    max_versions: int = 3
    target_file_mb: int = 128
    view_max_lag_seconds: int = 0
    tier_format: dict[str, str] = field(default_factory=dict)
    tier_compression: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for tier in (*self.tier_format, *self.tier_compression):
            _require_one_of("the name of a tier", tier, DATED_TIERS)
        for tier, file_format in self.tier_format.items():
            _require_one_of(f"storage.tier_format.{tier}", file_format, FILE_FORMATS)

    @property
    def target_file_bytes(self) -> int:
        return self.target_file_mb << 20


@dataclass(frozen=True)
class Retention:
    """Age thresholds for the three tiers and retention periods for the tables, in days."""

    hot_days: int = 7
    warm_days: int = 30
    cold_days: int = 365
    serving_days: int = 30
    analytical_days: int = 365
    enriched_days: int = 365
    metrics_days: int = 30
    quarantine_days: int = 7
    lookup_days: int = 7

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0:
            raise ValueError("retention periods cannot be negative")
        if not self.hot_days <= self.warm_days <= self.cold_days:
            raise ValueError("retention needs hot_days <= warm_days <= cold_days")


@dataclass(frozen=True)
class EnrichmentSwitches:
    """Feature flags for derived fields. `enabled=False` disables all, including readability."""

    enabled: bool = True
    entities: bool = True
    sentiment: bool = True
    topics: bool = True
    keywords: bool = True

    def is_on(self, feature: str) -> bool:
        return self.enabled and getattr(self, feature)


@dataclass(frozen=True)
class Mirror:
    """An external sink that also receives each batch, through any Spark connector.

    Disabled unless `format` is set. If `table` is set, rows go to that existing catalog table.
    """

    format: str | None = None
    table: str | None = None
    options: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Settings:
    """Top-level settings. Each attribute maps to a section of the TOML file."""

    spark: SparkSettings = SparkSettings()
    topic: TopicSettings = TopicSettings()
    consumer: ConsumerSettings = ConsumerSettings()
    storage: StorageSettings = StorageSettings()
    retention: Retention = Retention()
    enrichment: EnrichmentSwitches = EnrichmentSwitches()
    analytical_mirror: Mirror = Mirror()
    hot_mirror: Mirror = Mirror()

    @classmethod
    def load(cls, path: str | Path) -> Self:
        """Load a settings file, rejecting unknown keys so typos do not fall back to defaults."""
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        section_types = {section.name: section.type for section in fields(cls)}
        sections = {}
        for name, values in config.items():
            if name not in section_types:
                raise ValueError(f"Unknown section [{name}] in {path}")
            unknown_keys = values.keys() - {
                setting.name for setting in fields(section_types[name])
            }
            if unknown_keys:
                raise ValueError(
                    f"Unknown setting {name}.{min(unknown_keys)} in {path}"
                )
            sections[name] = section_types[name](**values)
        return cls(**sections)
