"""Endpoints: where a collection or a topic lives.

An endpoint is a Spark data source name plus its options. The document store and
the message broker are reached through their public Spark connectors
(``mongodb`` and ``kafka``); the same jobs run offline against Spark's own file
formats, which is how the test-suite runs them.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Endpoint:
    format: str
    path: str | None = None
    options: dict = field(default_factory=dict)

    @property
    def is_file(self) -> bool:
        return self.format in ("parquet", "json", "orc", "csv", "text")


def collection_files(path: str, format: str = "parquet") -> Endpoint:
    """A document collection kept as a folder of files."""
    return Endpoint(format, path)


def mongodb_collection(uri: str, database: str, collection: str, **options) -> Endpoint:
    """A collection behind the MongoDB Spark connector (untested here: no connector installed)."""
    opts = {"connection.uri": uri, "database": database, "collection": collection}
    opts.update(options)
    return Endpoint("mongodb", None, opts)


def topic_files(path: str, format: str = "parquet") -> Endpoint:
    """A topic kept as a folder of message files in the broker's row shape."""
    return Endpoint(format, path)


def kafka_topic(servers: str, topic: str, **options) -> Endpoint:
    """A topic behind Spark's Kafka connector (untested here: no connector installed)."""
    opts = {"kafka.bootstrap.servers": servers, "topic": topic}
    opts.update(options)
    return Endpoint("kafka", None, opts)
