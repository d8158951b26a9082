"""Settings for reading and writing the layers on an S3-compatible object store through S3A.

Every reader and writer of this package takes a Hadoop URI, so pointing a job at ``s3a://bucket/…``
is enough once the session carries these settings (and the ``hadoop-aws`` jar is on the classpath).
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def s3a_settings(endpoint: str, access_key: str, secret_key: str, path_style: bool = True,
                 ssl: bool | None = None) -> dict[str, str]:
    """Hadoop settings for a custom endpoint with static keys and (by default) path-style access."""
    settings = {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.access.key": access_key,
        "spark.hadoop.fs.s3a.secret.key": secret_key,
        "spark.hadoop.fs.s3a.path.style.access": "true" if path_style else "false",
        "spark.hadoop.fs.s3a.aws.credentials.provider":
            "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider",
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }
    if ssl is None:
        ssl = endpoint.startswith("https://")
    settings["spark.hadoop.fs.s3a.connection.ssl.enabled"] = "true" if ssl else "false"
    return settings


def configure(builder: SparkSession.Builder, endpoint: str, access_key: str, secret_key: str,
              path_style: bool = True) -> SparkSession.Builder:
    """Adds the S3A settings to a session builder."""
    for key, value in s3a_settings(endpoint, access_key, secret_key, path_style).items():
        builder = builder.config(key, value)
    return builder


def layer_uri(bucket: str, layer: str, table: str) -> str:
    """``s3a://<bucket>/<layer>/<table>``: where a layer's table lives in the store."""
    return f"s3a://{bucket}/{layer}/{table}"
