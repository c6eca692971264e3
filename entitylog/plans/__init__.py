"""The store and its maintenance: log, state tables, views, publishing, export, size checks."""
