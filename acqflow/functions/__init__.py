"""Column-level building blocks: JVM-side expressions that stay in whole-stage codegen."""
