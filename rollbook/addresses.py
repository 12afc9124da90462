"""Storage locations that executors can open with the session's endpoint and credentials.

Tasks read and write whole files through `pyarrow.fs`, which does not read the Spark config. An
`Address` ships the Hadoop settings for its scheme to the task and maps them to PyArrow options.
"""

import os
import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from urllib.parse import SplitResult, quote, unquote, urlsplit

from pyarrow import fs

# Hadoop config key prefix for each URI scheme.
SETTING_PREFIXES = {
    "s3": "fs.s3a.",
    "s3a": "fs.s3a.",
    "s3n": "fs.s3a.",
    "abfs": "fs.azure.",
    "abfss": "fs.azure.",
    "gs": "fs.gs.",
    "hdfs": "dfs.",
}

ResolvedPath = tuple[fs.FileSystem, str]


@dataclass(frozen=True)
class Address:
    """An absolute `uri` and its Hadoop `settings` (prefix stripped, excluded from the repr)."""

    uri: str
    settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    def child(self, name: str) -> "Address":
        """Return the address of child `name`, which is a bucket under a bare scheme like `s3a://`."""
        return replace(self, uri=posixpath.join(self.uri, quote(name, safe="@")))

    def open(self) -> ResolvedPath:
        """Resolve the URI to a PyArrow filesystem and a path within it."""
        resolvers = {
            "fs.s3a.": _resolve_s3,
            "fs.azure.": _resolve_azure,
            "fs.gs.": _resolve_gcs,
            "dfs.": _resolve_hdfs,
        }
        uri = urlsplit(self.uri)
        if uri.scheme not in SETTING_PREFIXES:
            return fs.FileSystem.from_uri(self.uri)
        return resolvers[SETTING_PREFIXES[uri.scheme]](
            uri, _drop_empty_options(**self.settings)
        )


def is_safe_relative_path(path: str | None) -> bool:
    """Return whether a relative path is normalized and stays inside its base directory."""
    return path is not None and not {"", ".", ".."} & set(path.split("/"))


def _resolve_s3(uri: SplitResult, settings: dict[str, str]) -> ResolvedPath:
    """Resolve an S3 URI. Per-bucket settings override global ones."""
    bucket = uri.netloc
    prefix = f"bucket.{uri.netloc}."
    settings |= {
        key.removeprefix(prefix): settings[key]
        for key in settings
        if key.startswith(prefix)
    }
    endpoint = settings.get("endpoint")
    region = settings.get("endpoint.region")
    providers = settings.get("aws.credentials.provider", "")
    options = _drop_empty_options(
        endpoint_override=endpoint,
        region=region if region or endpoint else fs.resolve_s3_region(bucket),
        scheme=(
            "https" if _is_enabled(settings, "connection.ssl.enabled", True) else "http"
        ),
        force_virtual_addressing=bool(endpoint)
        and not _is_enabled(settings, "path.style.access"),
        access_key=settings.get("access.key"),
        secret_key=settings.get("secret.key"),
        session_token=settings.get("session.token"),
        anonymous="Anonymous" in providers and "access.key" not in settings,
        role_arn="AssumedRole" in providers and settings.get("assumed.role.arn"),
    )
    if "proxy.host" in settings:
        use_ssl = _is_enabled(settings, "proxy.ssl.enabled")
        options["proxy_options"] = _drop_empty_options(
            scheme="https" if use_ssl else "http",
            port=int(settings.get("proxy.port", 443 if use_ssl else 80)),
            **{
                name: settings.get(f"proxy.{name}")
                for name in ("host", "username", "password")
            },
        )
    return fs.S3FileSystem(**options), _bucket_path(bucket, uri)


def _resolve_azure(uri: SplitResult, settings: dict[str, str]) -> ResolvedPath:
    """Resolve `abfss://<container>@<account>.<domain>/...`, preferring per-account settings."""
    container, _, host = uri.netloc.partition("@")
    suffix = f".{host}"
    settings |= {
        key.removesuffix(suffix): settings[key]
        for key in settings
        if key.endswith(suffix)
    }
    account, _, domain = host.partition(".")
    token_path = urlsplit(settings.get("account.oauth2.client.endpoint", "")).path
    credentials = {
        "SharedKey": {"account_key": settings.get("account.key")},
        "SAS": {"sas_token": settings.get("sas.fixed.token")},
        "OAuth": {
            "client_id": settings.get("account.oauth2.client.id"),
            "client_secret": settings.get("account.oauth2.client.secret"),
            "tenant_id": token_path.lstrip("/").partition("/")[0],
        },
    }
    filesystem = fs.AzureFileSystem(
        account,
        dfs_storage_authority=f".{domain}",
        blob_storage_authority=f".{domain}".replace(".dfs.", ".blob.", 1),
        **_drop_empty_options(
            **credentials.get(settings.get("account.auth.type", "SharedKey"), {})
        ),
    )
    return filesystem, _bucket_path(container, uri)


def _resolve_gcs(uri: SplitResult, settings: dict[str, str]) -> ResolvedPath:
    if key_file := settings.get("auth.service.account.json.keyfile"):
        # The client library only accepts a key file through this environment variable.
        os.environ["GOOGLE_APPLICATION_CREDENTIALS"] = key_file
    root_url = urlsplit(settings.get("storage.root.url", ""))
    options = _drop_empty_options(
        scheme=root_url.scheme,
        endpoint_override=root_url.netloc,
        project_id=settings.get("project.id"),
        anonymous=settings.get("auth.type") == "UNAUTHENTICATED",
    )
    return fs.GcsFileSystem(**options), _bucket_path(uri.netloc, uri)


def _resolve_hdfs(uri: SplitResult, settings: dict[str, str]) -> ResolvedPath:
    hadoop_conf = {f"dfs.{key}": value for key, value in settings.items()}
    filesystem = fs.HadoopFileSystem(
        uri.hostname or "default", uri.port or 0, extra_conf=hadoop_conf
    )
    return filesystem, unquote(uri.path)


def _bucket_path(bucket: str, uri: SplitResult) -> str:
    return bucket + unquote(uri.path).rstrip("/")


def _is_enabled(settings: Mapping[str, str], key: str, default: bool = False) -> bool:
    return settings.get(key, str(default)).strip().lower() == "true"


def _drop_empty_options(**options) -> dict:
    return {name: value for name, value in options.items() if value}
