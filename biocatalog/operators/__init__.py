"""DataFrame-to-DataFrame operators over specimens, files, lookups and logs."""
