"""Inputs: tables, envelopes from any frame, client records, landed API responses, shared tables."""
