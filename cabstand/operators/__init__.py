"""DataFrame transformations that turn raw rows into reports."""
