"""Pure DataFrame -> DataFrame transformations; none of them runs an action."""
