"""DataFrame -> DataFrame building blocks. Every operator is a lazy plan; none
collects user-level rows to the driver."""
