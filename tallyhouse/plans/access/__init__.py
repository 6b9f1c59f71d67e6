"""Role and privilege audits. This package does not enforce access control."""
