"""Where things live in the lake.

Every job takes a :class:`LakeLayout` so the same code can run against any bucket.
The defaults describe the landing bucket the sample tables were exported from.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LakeLayout:
    """Object-store roots used by the loaders.

    ``bucket`` is the URI prefix of the landing bucket, ending in ``/``. Entity
    documents sit under ``raw_prefix`` (and masked copies under ``masked_prefix``),
    snapshot array exports under ``internal_prefix``; masked mirrors of snapshot
    files are written below ``mirror_prefix``.
    """

    bucket: str = "s3://lake-demo-landing/"
    raw_prefix: str = "ingest/raw/"
    masked_prefix: str = "ingest/masked/"
    internal_prefix: str = "internal/"
    mirror_prefix: str = "masked/"
    production_env: str = "prd"

    @property
    def raw_root(self) -> str:
        return self.bucket + self.raw_prefix

    @property
    def masked_root(self) -> str:
        return self.bucket + self.masked_prefix

    @property
    def internal_root(self) -> str:
        return self.bucket + self.internal_prefix

    @property
    def mirror_root(self) -> str:
        return self.bucket + self.mirror_prefix


DEFAULT_LAYOUT = LakeLayout()

# Chunk limits of the loaders, in bytes (1 GB = 10**9 bytes).
BULK_CHUNK_LIMIT = 1_000_000_000
COMPACT_CHUNK_LIMIT = 1_500_000_000
