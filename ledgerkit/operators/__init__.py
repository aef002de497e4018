"""Relation-to-relation operators over the ledger and its reports."""
