"""Preparation of training corpora: search, deduplication, filtering, mixing, scoring, sharding and packing."""
