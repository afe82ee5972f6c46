"""DataFrame → DataFrame operators of the import, erase and browse jobs. No I/O, no actions."""
