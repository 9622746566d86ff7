"""Intermediate tables on the cluster's shared folder."""

from __future__ import annotations

from ledgerline.operators.lineage import new_folder, shuffles_deleted, stored

__all__ = ["new_folder", "shuffles_deleted", "stored"]
