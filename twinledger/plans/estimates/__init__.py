"""Low-cost estimates that avoid a full comparison."""
