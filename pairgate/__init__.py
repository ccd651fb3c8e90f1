"""Join records from two topics once per key, and report keys whose match is delayed."""

from pairgate.options import OptionError, SyncOptions

__all__ = ["OptionError", "SyncOptions"]
