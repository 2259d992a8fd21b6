"""Validation errors raised before a job writes any output."""


class InputError(ValueError):
    """Raised when an input cannot be found or is missing a required column."""


class ConfigError(ValueError):
    """Raised when a configuration cannot be read or is missing a required setting."""
