"""The catalog that wires raw tables to facts, and the runnable jobs."""
