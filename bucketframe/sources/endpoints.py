"""Connection settings for storage providers. Endpoints reference secrets by name and never store them."""

from __future__ import annotations

import os
from dataclasses import dataclass
from urllib.parse import urlsplit

from bucketframe.sources.bucket import BucketError

# Supported providers and the setting each requires. "grid" is an on-premises S3-compatible store.
REQUIRED_SETTING_BY_CLOUD = {
    "s3": "cloud_region",
    "grid": "endpoint_url",
    "azure": "account_name",
}


@dataclass(frozen=True)
class Endpoint:
    """Connection settings for a storage provider.

    `secret_env` names the environment variable that holds the account's secret key on every node.
    If it is omitted, the provider's SDK uses its default credential chain.
    """

    cloud: str
    cloud_region: str | None = None
    endpoint_url: str | None = None
    account_name: str | None = None
    secret_env: str | None = None

    @property
    def provider(self) -> str:
        """The lowercase cloud name."""
        return (self.cloud or "").lower()

    def validate(self) -> None:
        """Raise `BucketError` if the provider is unknown or a setting is missing or unsafe."""
        if self.provider not in REQUIRED_SETTING_BY_CLOUD:
            raise BucketError(
                f"unknown cloud {self.cloud!r}; use one of {', '.join(REQUIRED_SETTING_BY_CLOUD)}"
            )
        if not getattr(self, REQUIRED_SETTING_BY_CLOUD[self.provider]):
            raise BucketError(
                f"{self.provider} needs {REQUIRED_SETTING_BY_CLOUD[self.provider]}"
            )
        if self.secret_env and not self.account_name:
            raise BucketError("a secret key needs an account_name")
        url = urlsplit(self.endpoint_url or "")
        if url.username or url.password or url.query:
            raise BucketError("endpoint_url must not carry credentials; use secret_env")

    def location_of(self, bucket_name: str) -> str:
        """Return the canonical location of a bucket at this endpoint, regardless of how it is accessed."""
        host = urlsplit(self.endpoint_url).netloc.lower() if self.endpoint_url else None
        if self.provider == "azure":
            return f"azure://{self.account_name}/{bucket_name}"
        return f"grid://{host}/{bucket_name}" if host else f"s3://{bucket_name}"

    def secret(self) -> str | None:
        """Read the secret key from the current process's environment."""
        if self.secret_env and self.secret_env not in os.environ:
            raise BucketError(f"the environment variable {self.secret_env} is not set")
        return os.environ[self.secret_env] if self.secret_env else None

    def redact(self, text: str) -> str:
        """Mask the secret key in `text`, such as an SDK error message."""
        secret = self.secret_env and os.environ.get(self.secret_env)
        return text.replace(secret, "***") if secret else text
