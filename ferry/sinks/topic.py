"""Message topic writer."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ferry.endpoints import Endpoint


def publish(messages: DataFrame, endpoint: Endpoint) -> None:
    """Publish a batch of messages: ``value`` (text or bytes) and an optional ``key``.

    To Kafka every row becomes one message. A file topic appends the rows to its
    folder. Failures raise; nothing is skipped silently.
    """
    if "value" not in messages.columns:
        raise ValueError("messages need a 'value' column")
    cols = [c for c in ("key", "value") if c in messages.columns]
    out = messages.select(*cols)
    if endpoint.format == "kafka":
        out.write.format("kafka").options(**endpoint.options).save()
        return
    out.write.mode("append").format(endpoint.format).options(**endpoint.options).save(endpoint.path)
