"""Per-partition writers for external stores.

Clients are created by factories the caller supplies (credentials stay with
the caller).  Every writer is safe to re-run for a batch: hash writes keep
the entry with the larger seq, documents carry a stable id, and the JDBC
upsert is keyed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any, Protocol

from pyspark.sql import DataFrame


class HashClient(Protocol):
    def hget(self, name: str, key: str) -> str | None: ...
    def hset(self, name: str, key: str, value: str) -> Any: ...


def write_hash(entries: DataFrame, client_factory: Callable[[], HashClient],
               seq_hash_suffix: str = ":seq") -> None:
    """Write ``(hash, field, value, seq)`` rows; an entry only replaces an older seq.

    The seq of each stored value is kept in a companion hash, so replaying
    an older batch never overwrites a newer value.
    """
    def run(rows: Iterable) -> None:
        client = client_factory()
        try:
            for r in rows:
                seq_name = r["hash"] + seq_hash_suffix
                stored = client.hget(seq_name, r["field"])
                if stored is not None and int(stored) >= r["seq"]:
                    continue
                client.hset(r["hash"], r["field"], r["value"])
                client.hset(seq_name, r["field"], str(r["seq"]))
        finally:
            close = getattr(client, "close", None)
            if close:
                close()
    entries.select("hash", "field", "value", "seq").foreachPartition(run)


def write_documents(documents: DataFrame, send_bulk: Callable[[list[str]], None], batch_size: int = 1000) -> None:
    """Send bulk request bodies of ``batch_size`` documents from each partition."""
    from streamlens.sinks.payloads import bulk_lines

    def run(rows: Iterable) -> None:
        body: list[str] = []
        for r in rows:
            body.append(r["value"])
            if len(body) >= batch_size:
                send_bulk(body)
                body = []
        if body:
            send_bulk(body)
    bulk_lines(documents).foreachPartition(run)


def upsert_jdbc(latest: DataFrame, connect: Callable[[], Any], table: str = "sensor_temp",
                statement: str | None = None, batch_size: int = 1000) -> None:
    """Upsert ``(id, temperature, seq)`` rows into ``table`` through a DB-API connection.

    The table keeps each value's ``seq``, and only a newer one replaces it, so
    replaying an old batch changes nothing.

    The default statement is the standard ``INSERT … ON CONFLICT`` form
    (PostgreSQL, SQLite); pass ``statement`` for other dialects, e.g.
    ``INSERT … ON DUPLICATE KEY UPDATE`` for MySQL.
    """
    sql = statement or (f"INSERT INTO {table} (id, temp, seq) VALUES (?, ?, ?) "
                        f"ON CONFLICT (id) DO UPDATE SET temp = excluded.temp, seq = excluded.seq "
                        f"WHERE {table}.seq IS NULL OR {table}.seq < excluded.seq")

    def run(rows: Iterable) -> None:
        conn = connect()
        try:
            cur = conn.cursor()
            batch = []
            for r in rows:
                batch.append((r["id"], r["temperature"], r["seq"]))
                if len(batch) >= batch_size:
                    cur.executemany(sql, batch)
                    batch = []
            if batch:
                cur.executemany(sql, batch)
            conn.commit()
        finally:
            conn.close()
    latest.select("id", "temperature", "seq").foreachPartition(run)


def publish_kafka(messages: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str | None = None):
    """Publish ``value`` (and optional ``key``) to a Kafka topic.

    Needs Spark's Kafka connector on the classpath.  Streaming frames are
    started as a query with ``checkpoint``; batch frames are written once.
    """
    cols = [c for c in ("key", "value") if c in messages.columns]
    out = messages.select(*cols)
    if messages.isStreaming:
        return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                .option("topic", topic).option("checkpointLocation", checkpoint).start())
    out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save()
    return None


def read_kafka(spark, bootstrap_servers: str, topic: str = "sensor", starting: str = "latest"):
    """Subscribe to a Kafka topic as a stream of records (needs the connector)."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic).option("startingOffsets", starting).load())
