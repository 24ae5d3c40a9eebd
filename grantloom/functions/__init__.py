"""JVM-native column expressions that work in any session time zone, with or without ANSI mode."""
