"""Provenance metadata required before a dataset can be ingested."""

from __future__ import annotations

from dataclasses import asdict, dataclass

DATA_KINDS = ("measured", "synthetic", "illustrative")


@dataclass(frozen=True)
class Dataset:
    """Dataset provenance, stored verbatim. See `catalog.COLUMNS` for field descriptions.

    Null or blank fields are rejected on construction, so ingestion requires complete metadata.
    """

    data_kind: str
    release: str
    source_url: str
    license: str
    attribution: str
    units: str
    time_zone: str
    factor_method: str
    geographic_scope: str

    def __post_init__(self) -> None:
        if blank_fields := [
            name for name, value in asdict(self).items() if not (value or "").strip()
        ]:
            raise ValueError(
                f"the description of a data set lacks its {', '.join(blank_fields)}"
            )
        if self.data_kind not in DATA_KINDS:
            raise ValueError(f"data_kind must be one of {', '.join(DATA_KINDS)}")
