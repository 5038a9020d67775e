from threadtide import cli
from threadtide.llm import jobs

if __name__ == "__main__":
    cli.main(jobs=cli.find_jobs([jobs]))
