"""Rebuild warehouse tables from the archived inputs. Each load uses a new workspace in the shared folder."""
