"""Data repair for the new system: backfills, corrections and reconciliation break history."""
