"""The Parquet extracts that the corpus queries read."""

from claimloom.sources.extracts import Extract

DOCUMENTS = Extract(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = Extract("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})
PAGES = Extract("pages", {"page_id": "bigint", "url": "string", "html": "string"})
EMBEDDINGS = Extract(
    "embeddings", {"vec_id": "bigint", "embedding": "array<float>", "label": "int"}
)
