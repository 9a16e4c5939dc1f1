"""Topic sinks: keyless messages to a Kafka topic, or to message files."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish(df: DataFrame, bootstrap_servers: str, topic: str, value_col: str = "value",
            options: dict[str, str] | None = None) -> None:
    """Send each row's ``value_col`` as a keyless message (at least once)."""
    writer = (df.select(df[value_col].cast("string").alias("value")).write.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()


def publish_stream(stream: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str,
                   value_col: str = "value"):
    """Streaming form of ``publish``; returns the started query."""
    return (stream.select(stream[value_col].cast("string").alias("value")).writeStream
            .format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic).option("checkpointLocation", checkpoint).start())


def write_message_files(df: DataFrame, path: str, value_col: str = "value") -> None:
    """Append messages as text files, one message per line (a topic stand-in for
    environments without a broker)."""
    df.select(df[value_col].cast("string").alias("value")).write.mode("append").text(path)
