"""DataFrame-to-DataFrame transforms of the mart; they do no I/O and run no actions."""
