"""A deployment's connection settings, credentials and validation rules, read from one TOML file.

The file contains no secrets: `password_env` names the environment variable holding a password.
"""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from tillhouse.operators.validation import (
    Require,
    Rule,
    RulesByTable,
    QuarantineUnless,
    Unique,
)
from tillhouse.sources.database import Database
from tillhouse.sources.feed import RECORD_FIELDS, Feed, Fields, ReplyArchive
from tillhouse.sources.stock_client import StockClient
from tillhouse.sources.stock_service import (
    ArchivingFeed,
    RawResponseStore,
    StockService,
)
from tillhouse.sources.tables import CompositeSource, Source, read_table
from tillhouse.storage.lake import Lake

Section = Mapping[str, Any]


@dataclass(frozen=True)
class Settings:
    """The storage `root`, the `source`, and optionally a `warehouse`, a live feed and `rules`."""

    root: str
    source: Source
    warehouse: Database | None
    stock_service: Section | None
    rules: RulesByTable
    feed_fields: Fields

    @classmethod
    def load(cls, path: str) -> Settings:
        with open(path, "rb") as file:
            return cls._from_sections(**tomllib.load(file))

    @classmethod
    def _from_sections(
        cls,
        root: str,
        source: Section,
        warehouse: Section | None = None,
        stock_service: Section | None = None,
        rules: Mapping[str, Section] | None = None,
        feed_fields: Fields | None = None,
    ) -> Settings:
        return cls(
            root=root,
            source=source.get("folder") or Database(**_resolve_password(source)),
            warehouse=Database(**_resolve_password(warehouse)) if warehouse else None,
            stock_service=stock_service,
            rules={
                table: [_parse_rule(name, spec) for name, spec in table_rules.items()]
                for table, table_rules in (rules or {}).items()
            },
            feed_fields={**RECORD_FIELDS, **(feed_fields or {})},
        )

    def feed(self, spark: SparkSession) -> Feed:
        """Return the live stock feed if configured, otherwise the source's archived feed."""
        if not self.stock_service:
            return ReplyArchive(self.source)
        config = _resolve_password(self.stock_service)
        stores = (
            read_table(spark, self.source, "stores")
            if config.pop("per_store", True)
            else None
        )
        service_options = {
            key: config.pop(key)
            for key in ("connections", "date_format")
            if key in config
        }
        live_feed = StockService(StockClient(**config), stores, **service_options)
        return ArchivingFeed(live_feed, RawResponseStore(self.root))

    def tables(self, spark: SparkSession, silver_date: date | None = None) -> Source:
        """Return the report inputs: the source or a silver snapshot, plus raw stock responses."""
        main_source = (
            Lake(spark, self.root).silver.on(silver_date)
            if silver_date
            else self.source
        )
        response_source = (
            RawResponseStore(self.root) if self.stock_service else self.source
        )
        return CompositeSource(main_source, {"stock_feed": response_source})


def _resolve_password(section: Section) -> dict[str, Any]:
    config = dict(section)
    if env_var := config.pop("password_env", None):
        if env_var not in os.environ:
            raise LookupError(
                f"the environment variable {env_var} should hold a password"
            )
        config["password"] = os.environ[env_var]
    return config


def _parse_rule(name: str, spec: str | Section) -> Rule:
    match spec:
        case str(condition):
            return Require(name, condition)
        case {"quarantine_unless": str(condition)}:
            return QuarantineUnless(name, condition)
        case {"unique": list(key_columns)}:
            return Unique(name, tuple(key_columns))
    raise ValueError(
        f"rule {name} must be a condition, or have quarantine_unless or unique"
    )
