"""Entity resolution for courses, course families and people."""
