"""CLI subcommands. Each reads its options and calls one job."""
