"""Column-expression helpers and small numeric routines shared by operators."""
