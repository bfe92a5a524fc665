"""Readers for the landed datasets and the raw-JSON staging loads."""
